"""Storage for job output: plain Parquet and JSON in folders that are never overwritten."""

from macroloom.storage.buckets import (
    Slots,
    bucket_share,
    save_bucketed,
    slots_in_use,
    slots_of,
)
from macroloom.storage.folders import (
    Folder,
    checkpointed,
    scratch_folder,
    session_folder,
    staging,
)
from macroloom.storage.upserts import UpsertTable
from macroloom.storage.versions import CorruptVersionError, Versions, job_output

__all__ = [
    "CorruptVersionError",
    "Folder",
    "Slots",
    "UpsertTable",
    "Versions",
    "bucket_share",
    "checkpointed",
    "job_output",
    "save_bucketed",
    "scratch_folder",
    "session_folder",
    "slots_in_use",
    "slots_of",
    "staging",
]
