"""Table sources and sinks: declared-schema reads and versioned snapshot writes."""

from fitledger.sources.snapshots import SnapshotStore
from fitledger.sources.tables import SchemaError, Tables, conform, distinct_rows, read_table

__all__ = ["SchemaError", "SnapshotStore", "Tables", "conform", "distinct_rows", "read_table"]
