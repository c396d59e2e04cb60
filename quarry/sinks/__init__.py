"""Writers for files, catalog tables and databases."""

from quarry.sinks.files import (
    LOSSLESS_CSV_WRITE,
    SAVE_MODES,
    save_table,
    write_avro,
    write_csv,
    write_json,
    write_orc,
    write_parquet,
    write_partitioned,
    write_with_mode,
)
from quarry.sinks.jdbc import write_jdbc, write_jdbc_batched

__all__ = [
    "LOSSLESS_CSV_WRITE",
    "SAVE_MODES",
    "save_table",
    "write_avro",
    "write_csv",
    "write_jdbc",
    "write_jdbc_batched",
    "write_json",
    "write_orc",
    "write_parquet",
    "write_partitioned",
    "write_with_mode",
]
