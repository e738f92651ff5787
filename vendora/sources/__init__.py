"""Reading the shop's raw exports and writing results."""

from vendora.sources.tables import (
    RAW_SCHEMAS,
    RAW_TABLES,
    describe_tables,
    load_tables,
    read_table,
    register_tables,
    table_shapes,
)
