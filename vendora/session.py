"""Spark session helpers.

`build_session` creates a session with the settings the jobs are tuned for
(adaptive execution with skew-join splitting and partition coalescing, UTC
dates, no web UI). `checkpoint_dir` reads the shared checkpoint folder that a
cluster names in ``spark.checkpoint.dir``; jobs that cut lineage use it.
"""

from __future__ import annotations

import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.ansi.enabled": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "vendora", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the package's default settings.

    On a cluster pass ``master=None`` so the launcher decides, and size
    ``shuffle_partitions`` to the data (about 128 MB of shuffle per task).
    On a cluster ``spark.checkpoint.dir`` must name a folder that all machines
    share; a local session without one gets a fresh scratch folder.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    checkpoint_dir(spark)
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Without a configured folder a local session gets a scratch folder; on a
    cluster that is an error, as machines do not see each other's folders.

    Makes it the SparkContext checkpoint folder as well, so that
    ``DataFrame.checkpoint()`` writes there.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    path = sc.getConf().get("spark.checkpoint.dir", None)
    if not path:
        if sc.master.partition("[")[0] != "local":
            raise ValueError("spark.checkpoint.dir must name a folder that all machines of the cluster share")
        path = tempfile.mkdtemp(prefix="vendora-ckpt-")
    sc.setCheckpointDir(path)
    return sc.getCheckpointDir()


def shared_dir(spark: SparkSession) -> str:
    """The folder of ``spark.checkpoint.dir``, which outlives the session; without one, the session's own folder."""
    return spark.sparkContext.getConf().get("spark.checkpoint.dir", None) or checkpoint_dir(spark)


def new_folder(spark: SparkSession, name: str) -> str:
    """A path for new files in the checkpoint folder, never used before."""
    return f"{checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"


@contextmanager
def smaller_tasks(spark: SparkSession, times: int):
    """What runs in this context deals the rows of its shuffles out to up to ``times`` as many tasks.

    Spark sizes tasks by the compressed bytes they read. Where rows get much wider
    after the shuffle and are then sorted, tasks of that size spill. Partitions are
    not raised above 200: Spark holds and sorts what it writes to more of them.
    """
    parts, size = "spark.sql.shuffle.partitions", "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = {name: spark.conf.get(name) for name in (parts, size)}
    in_bytes = spark.sparkContext._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(before[size])
    try:
        spark.conf.set(parts, str(max(int(before[parts]), min(int(before[parts]) * times, 200))))
        spark.conf.set(size, f"{max(1, in_bytes // times)}b")
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def written(df):
    """``df`` as a table in the checkpoint folder; unlike after a checkpoint, its plan starts afresh."""
    path = new_folder(df.sparkSession, "table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def cut_lineage(df, spark: SparkSession | None = None):
    """Materialise ``df`` reliably in the checkpoint folder and return it.

    Reliable checkpoints survive the loss of executors.
    """
    checkpoint_dir(spark or df.sparkSession)
    return df.checkpoint(eager=True)
