"""Session helpers: a configured SparkSession and durable intermediate results."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str | None = None, app: str = "casebook",
                  shuffle_partitions: int | None = None,
                  checkpoint_dir: str | None = None, **conf: str) -> SparkSession:
    """SparkSession with the settings the operators assume: UTC session time,
    adaptive execution with skew-join handling, and no web UI."""
    b = SparkSession.builder.appName(app)
    if master:
        b = b.master(master)
    settings = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        # Parsing JSON and Markdown costs CPU per byte; let small compressed
        # shuffle partitions stay separate tasks instead of merging to 1 MB.
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
        # Rows that go to Python hold whole documents.
        "spark.sql.execution.arrow.maxRecordsPerBatch": "1000",
        # Streams keep waiting parts of versions, whole texts among them, on disk.
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf)
    for k, v in settings.items():
        b = b.config(k, v)
    spark = b.getOrCreate()
    if checkpoint_dir:
        ensure_checkpoint_dir(spark, checkpoint_dir)
    return spark


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the cluster's `spark.checkpoint.dir`; set `fallback` only when none is set."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    sc.setCheckpointDir(configured or fallback)
    return sc.getCheckpointDir()


def _is_local(spark: SparkSession) -> bool:
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for durable intermediate data (spark.checkpoint.dir).

    On a cluster the setting is required. A local session (one machine, as in
    tests) without it gets a fresh scratch folder."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if not current:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if not configured:
            if not _is_local(spark):
                raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
            import tempfile
            configured = tempfile.mkdtemp(prefix="casebook-checkpoints-")
        sc.setCheckpointDir(configured)
        current = sc.getCheckpointDir()
    return current


def durable(df: DataFrame) -> DataFrame:
    """Materialise `df` reliably in the checkpoint folder and cut its lineage, so
    a lost executor cannot recompute it differently."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame) -> DataFrame:
    """`df` as a Parquet table in the checkpoint folder. Unlike a checkpoint, its true
    size is known to later joins, which broadcast it if it is small and shuffle it if not."""
    path = f"{checkpoint_root(df.sparkSession)}/stored-{uuid.uuid4()}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
