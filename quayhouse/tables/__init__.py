"""Parquet tables published in the Spark catalog.

Every change follows the same two steps: write a new folder, then point the catalog at it.
If a job fails between the two, readers see no change.
"""

from quayhouse.tables.append_once import AppendOnceTable
from quayhouse.tables.copy_on_write import CopyOnWriteTable
from quayhouse.tables.merge_on_read import HistoryExpired, MergeOnReadTable
from quayhouse.tables.target import Target

__all__ = [
    "AppendOnceTable",
    "CopyOnWriteTable",
    "HistoryExpired",
    "MergeOnReadTable",
    "Target",
]
