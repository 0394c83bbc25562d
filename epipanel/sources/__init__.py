"""Reading the raw tables with declared schemas, and writing the tables the jobs produce."""

from epipanel.sources.readers import (
    read_case_reports,
    read_documents,
    read_mobility_reports,
    read_raw,
    read_response_measures,
    read_table,
    stream_raw,
)
from epipanel.sources.writers import (
    append_table,
    materialize,
    read_written,
    table_exists,
)

__all__ = [
    "append_table",
    "materialize",
    "read_case_reports",
    "read_documents",
    "read_mobility_reports",
    "read_raw",
    "read_response_measures",
    "read_table",
    "read_written",
    "stream_raw",
    "table_exists",
]
