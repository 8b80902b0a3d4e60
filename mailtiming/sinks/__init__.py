"""Writers and the shared storage location of the jobs."""

from mailtiming.sinks.storage import (
    storage_root, job_location, write_table, read_back, overwrite_partitions,
    append_table,
)

__all__ = [
    
    "storage_root", "job_location", "write_table", "read_back", "overwrite_partitions",
    "append_table",
]
