"""Reading and writing the platform tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from edupulse.schemas import TABLE_SCHEMAS


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read one Parquet table of ``base_dir`` with its declared schema."""
    schema = schema or TABLE_SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(base_dir, name))


def read_parquet_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a Parquet table written by these jobs (feature, weekly or forecast tables)."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on the job's file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def read_csv_table(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    drop_cols: list[str] | None = None,
) -> DataFrame | None:
    """Read a CSV with a header under a declared schema of string-typed raw columns.

    Returns None for a missing file. Listed columns are dropped. Columns whose
    name contains ``date`` or ends in ``_ts`` are parsed leniently: values that
    do not parse become null instead of failing the job.
    """
    if not table_exists(spark, path):
        return None
    raw_schema = T.StructType([T.StructField(f.name, T.StringType(), True) for f in schema.fields])
    df = spark.read.schema(raw_schema).option("header", True).option("mode", "PERMISSIVE").csv(path)
    if drop_cols:
        df = df.drop(*drop_cols)
    cols = []
    for f in schema.fields:
        if drop_cols and f.name in drop_cols:
            continue
        c = F.col(f.name)
        if isinstance(f.dataType, T.DateType):
            cols.append(F.to_date(F.try_to_timestamp(c)).alias(f.name))
        elif isinstance(f.dataType, T.TimestampType):
            cols.append(F.try_to_timestamp(c).alias(f.name))
        elif isinstance(f.dataType, T.StringType):
            cols.append(c.alias(f.name))
        else:
            cols.append(c.try_cast(f.dataType).alias(f.name))
    return df.select(*cols)


def write_csv_table(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a CSV with a header."""
    df.write.mode(mode).option("header", True).csv(path)


def write_parquet_table(
    df: DataFrame,
    path: str,
    partition_by: list[str] | None = None,
    mode: str = "overwrite",
    sort_within: list[str] | None = None,
) -> None:
    """Write a Parquet table, optionally partitioned and sorted inside each file.

    Partitioning by week lets later week filters prune whole folders; sorting
    by student inside a partition keeps per-student reads narrow. Rows are
    rebalanced by the partition columns first: a week then has a few files
    instead of one from every task, and adaptive execution still splits a
    busy week over several tasks.
    """
    out = df.hint("rebalance", *partition_by) if partition_by else df
    order = list(partition_by or []) + list(sort_within or [])
    if order:
        out = out.sortWithinPartitions(*order)
    writer = out.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
