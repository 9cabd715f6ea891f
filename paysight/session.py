"""Session settings and shared-folder helpers.

Jobs that write intermediate tables or streaming checkpoints put them under
the cluster's shared checkpoint folder, named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are tuned for: adaptive execution re-plans joins from
# measured stage sizes (broadcasting small fence and lookup tables, splitting
# skewed partitions), and coalesces small shuffle partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "paysight",
    master: str | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a session with the recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster it must be set: intermediate tables and stream checkpoints
    must live on storage every executor and a restarted driver can reach, so
    an unset value raises. A local-mode session (one machine, where a local
    folder is shared by every task) that has none gets a fresh temporary
    folder, which is also set as its checkpoint folder.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if not value and spark.sparkContext.master.startswith("local"):
        value = tempfile.mkdtemp(prefix="paysight-")
        spark.sparkContext.setCheckpointDir(value)
    if not value:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder"
        )
    return value.rstrip("/")


def new_shared_path(spark: SparkSession, prefix: str) -> str:
    """A fresh, unused path under the shared checkpoint folder."""
    return f"{checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def written(df: DataFrame, prefix: str) -> DataFrame:
    """``df`` written to a new table in the shared folder and read back.

    The planner knows the size of a written table, where it can only guess
    that of an aggregate.
    """
    path = new_shared_path(df.sparkSession, prefix)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
