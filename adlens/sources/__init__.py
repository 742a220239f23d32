"""Reading raw logs with declared schemas, and writing day-partitioned stages."""

from adlens.sources.session import shared_dir, use_utc
from adlens.sources.sinks import export_csv, read_stage, write_days
from adlens.sources.tables import (
    LogTables,
    normalize_decimals,
    read_source,
    read_table,
    spread,
)

__all__ = [
    "LogTables",
    "export_csv",
    "normalize_decimals",
    "read_source",
    "read_stage",
    "read_table",
    "spread",
    "shared_dir",
    "use_utc",
    "write_days",
]
