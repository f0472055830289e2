"""Session and checkpoint helpers.

Jobs that cut lineage (dense numbering, exact splits, model training) write a
reliable checkpoint into the shared folder named by ``spark.checkpoint.dir``.
On a cluster that setting must point at shared storage; only a local session
without one gets a private scratch folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

#: Settings a cropscope session starts with; deployments may override any of them.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}

#: The setting by which Spark removes the shuffle files of a query once it has ended.
REMOVE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(master: str | None = None, app_name: str = "cropscope", **conf: str) -> SparkSession:
    """Create or reuse a session with adaptive execution on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session, configuring it if needed.

    Reads ``spark.checkpoint.dir`` (or a folder already set on the context).
    Only a local-mode session without either gets a fresh scratch folder; a
    cluster session without one is an error, because executors cannot share a
    machine-local path.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
        configured = tempfile.mkdtemp(prefix="cropscope-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unused path under the checkpoint folder for a job's own output."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/cropscope/{name}-{uuid.uuid4().hex}"


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` into the shared checkpoint folder and cut its lineage.

    Unlike caching, a reliable checkpoint survives the loss of the executors
    that computed it, so sampled range bounds or random keys cannot change on
    recomputation.  Nothing reads the shuffle files behind it any more, so they go at once;
    otherwise those of a long job would pile up until the driver collects garbage.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    before = spark.conf.get(REMOVE_SHUFFLES)
    spark.conf.set(REMOVE_SHUFFLES, "true")
    try:
        # The setting counts for plans made under it, so ``df`` itself keeps its shuffle files.
        return df.select("*").checkpoint(eager=True)
    finally:
        spark.conf.set(REMOVE_SHUFFLES, before)
