"""Session settings and lineage cutting for iterative jobs."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Stream state (joins, de-duplication, per-product stock) grows with the
    # data; RocksDB keeps it on local disk instead of executor memory.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(master: str | None = None, app: str = "shopfloor", **conf: str) -> SparkSession:
    """A session with adaptive execution on and UTC as the session time zone."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULTS, **conf}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``, if any.

    The folder is registered with the SparkContext the first time it is seen.
    """
    sc = spark.sparkContext
    current = sc._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return configured
    return None


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and drop its lineage when a shared checkpoint folder exists.

    Without one the frame is persisted (memory, then disk) so that iterative
    loops do not recompute earlier rounds; lost blocks are rebuilt from lineage.
    """
    if checkpoint_dir(df.sparkSession):
        return df.checkpoint(eager=True)
    out = df.persist()
    out.count()
    return out


def store_rows(df: DataFrame) -> DataFrame:
    """Compute a large ``df`` once and keep it compressed on the executors' disks.

    It takes a fraction of a checkpoint's space and stays partitioned as it is;
    lost blocks are rebuilt from lineage.
    """
    out = df.persist(StorageLevel.DISK_ONLY)
    out.count()
    return out
