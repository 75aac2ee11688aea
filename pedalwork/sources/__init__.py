"""Reading: landing listings, catalog tables, Parquet datasets and snapshots."""

from pedalwork.sources.catalog import catalog_name, register_table, scan_table
from pedalwork.sources.files import read_parquet, read_snapshots
from pedalwork.sources.landing import is_data_file, landing_manifest, list_landing, may_proceed

__all__ = [
    "catalog_name",
    "is_data_file",
    "landing_manifest",
    "list_landing",
    "may_proceed",
    "read_parquet",
    "read_snapshots",
    "register_table",
    "scan_table",
]
