"""Scratch storage that is shared by all executors and survives executor loss.

All data is stored under the directory configured by ``spark.checkpoint.dir``.
"""

import tempfile
import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from filmlake.sources.files import Folder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_STAGED_FOLDERS: WeakKeyDictionary[DataFrame, Folder] = WeakKeyDictionary()


def get_shared_root(spark: SparkSession) -> str:
    """Return the shared root directory. If unset, use a temporary directory in local mode and raise otherwise."""
    root = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root is None:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
            )
        root = (
            Folder(spark, tempfile.gettempdir())
            .temporary_child(f"filmlake-{uuid.uuid4().hex}")
            .path
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a shared scratch directory that is deleted when the Spark application exits."""
    return _allocate_scratch_folder(spark, purpose).path


def checkpointed(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to truncate its lineage. Cheaper than ``staged`` for results read in full."""
    get_shared_root(rows.sparkSession)
    return rows.checkpoint()


def staged(rows: DataFrame, purpose: str = "stage") -> DataFrame:
    """Write a DataFrame to Parquet and read it back, giving later joins accurate size statistics and column pruning."""
    folder = _allocate_scratch_folder(rows.sparkSession, purpose)
    rows.write.parquet(f"{folder.path}/rows")
    staged_df = rows.sparkSession.read.schema(rows.schema).parquet(
        f"{folder.path}/rows"
    )
    _STAGED_FOLDERS[staged_df] = folder
    return staged_df


def release_staged(*dfs: DataFrame) -> None:
    """Delete the files backing ``staged`` results, which must not be read again. Other DataFrames are ignored."""
    for df in dfs:
        if df in _STAGED_FOLDERS:
            _STAGED_FOLDERS.pop(df).discard()


def _allocate_scratch_folder(spark: SparkSession, purpose: str) -> Folder:
    return Folder(spark, get_shared_root(spark)).temporary_child(
        f"filmlake-{purpose}-{uuid.uuid4().hex}"
    )
