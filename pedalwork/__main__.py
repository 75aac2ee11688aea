"""Run a batch job: ``python -m pedalwork {curate,stats,daily} ...``."""

import sys

from pedalwork.cli import main

sys.exit(main())
