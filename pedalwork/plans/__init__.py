"""Jobs and analytics built from the operators: curation, statistics, reports."""
