"""Session settings and the shared working folder."""

from __future__ import annotations

import atexit
import os
import tempfile
import uuid

from pyarrow import fs
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

# Working folders made by this process, removed when it ends.
_made: list[str] = []

# Settings a batch of these jobs wants at any scale: adaptive execution so that
# shuffle partitions coalesce, skewed join partitions split and small join sides
# found at run time turn into broadcasts.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Checkpointed data goes as soon as nothing refers to it.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming state (seen lines, running counts) can outgrow memory; RocksDB keeps it on disk.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str = "local[*]", app_name: str = "keyloom", **conf: str) -> SparkSession:
    """A session with the recommended settings; extra settings override them."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for k, v in {**RECOMMENDED_CONF, "spark.ui.enabled": "false", "spark.ui.showConsoleProgress": "false",
                 **conf}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set to a folder every executor can reach. Only a
    local-mode session without the setting gets a private folder of its own.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root
    if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running these jobs")
    root = tempfile.mkdtemp(prefix="keyloom-checkpoints-")
    _made.append(root)
    sc.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, not yet existing path under the shared checkpoint folder."""
    root = checkpoint_root(spark).rstrip("/")
    path = f"{root}/keyloom-{label}-{uuid.uuid4().hex[:12]}"
    _made.append(path)
    return path


def _remove(folder: str) -> None:
    store, path = fs.FileSystem.from_uri(folder)
    if store.get_file_info(path).type == fs.FileType.Directory:
        store.delete_dir(path)


@atexit.register
def remove_scratch() -> None:
    """Remove the working folders this process has made; results that still read them become unusable."""
    while _made:
        _remove(_made.pop())


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet to the shared working folder and read it back.

    This cuts the lineage and survives lost executors: later stages read the
    files instead of repeating the work, and values that depend on the row order
    (such as ``monotonically_increasing_id``) stay fixed from here on.
    """
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Rounds:
    """Successive versions of an intermediate table: once a new one is written, the one before is deleted."""

    def __init__(self, label: str) -> None:
        self.label, self.last = label, None

    def write(self, df: DataFrame) -> DataFrame:
        """``materialize`` the next version. Only the newest version can be read afterwards."""
        path = scratch_path(df.sparkSession, self.label)
        df.write.parquet(path)
        if self.last:
            _made.remove(self.last)
            _remove(self.last)
        self.last = path
        return df.sparkSession.read.schema(df.schema).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``, in any store that Spark reads."""
    try:
        spark.read.format("binaryFile").load(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return False
        raise
    return True


def require_free(spark: SparkSession, overwrite: bool, *paths: str) -> None:
    """Raise FileExistsError, before anything is written, if output exists that may not be replaced."""
    taken = [] if overwrite else [path for path in paths if path_exists(spark, path)]
    if taken:
        raise FileExistsError(f"output exists: {', '.join(taken)}")

