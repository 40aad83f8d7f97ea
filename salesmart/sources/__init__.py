"""Reading landed files and stored tables, and writing the layers."""

from salesmart.sources.landing import (
    bronze_from_landing,
    read_landed_csv,
    read_landed_json,
    read_landing_table,
)
from salesmart.sources.tables import (
    SchemaMismatch,
    append_table,
    compare_schemas,
    overwrite_table,
    read_table,
    table_exists,
)

__all__ = [
    "SchemaMismatch",
    "append_table",
    "bronze_from_landing",
    "compare_schemas",
    "overwrite_table",
    "read_landed_csv",
    "read_landed_json",
    "read_landing_table",
    "read_table",
    "table_exists",
]
