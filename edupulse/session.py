"""Spark session settings the jobs rely on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def build_session(
    app_name: str = "edupulse",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    checkpoint_dir: str | None = None,
) -> SparkSession:
    """Return a session with UTC time, adaptive execution and no web UI.

    ``master`` and ``shuffle_partitions`` are only applied when given, so a
    cluster submit keeps its own settings.
    """
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark, checkpoint_dir)
    return spark


def ensure_checkpoint_dir(spark: SparkSession, fallback: str | None = None) -> str | None:
    """Use the cluster's checkpoint folder; set ``fallback`` only when none is named.

    The folder comes from ``SparkContext.getCheckpointDir()`` or the
    ``spark.checkpoint.dir`` setting. Returns the folder in use, or None.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    named = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    target = named or fallback
    if target:
        sc.setCheckpointDir(target)
        return sc.getCheckpointDir()
    return None


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder when one is set.

    A reliable checkpoint survives the loss of executors, unlike caching.
    Without a checkpoint folder the plan is returned as it is; every caller
    builds deterministic plans, so recomputation gives the same rows.
    """
    if ensure_checkpoint_dir(df.sparkSession):
        return df.checkpoint(eager=True)
    return df
