"""pedalwork: Spark jobs that turn landed bike-share and taxi trip exports into typed
tables and trip analytics.

Subpackages:

* ``functions`` - column expressions (text typing, wall-clock parsing, great-circle distance).
* ``operators`` - DataFrame-to-DataFrame building blocks (mapping, schema pruning,
  grouped statistics, sketches, graph and geometry operators).
* ``sources`` / ``sinks`` - landing-zone listings, catalog tables, Parquet datasets,
  timestamped snapshots and warehouse tables.
* ``plans`` - the jobs: curation, station/year statistics, the daily run and the
  trip analytics built on them.
* ``streaming`` - incremental file ingestion and live aggregates with checkpoints.
"""

__version__ = "0.1.0"
