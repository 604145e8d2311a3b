"""Bulk loading of cohorts, students and events into the platform tables.

Tables are loaded in dependency order (cohorts before the students that
point at them, students before their events), each cast to its declared
schema with every row as given: loading neither deduplicates nor
validates; ``audit_constraints`` reports what breaks the rules.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edupulse.schemas import TABLE_SCHEMAS
from edupulse.sources.tables import table_exists, table_path

LOAD_ORDER = ["cohorts", "students", "lms_events"]


# Values given to columns an input lacks altogether; other absent columns are null.
ABSENT_DEFAULTS = {"status": "enrolled", "has_job": False, "scholarship": False, "attempt_number": 0}
NOW_COLUMNS = {"created_at", "updated_at"}


def conform_table(df: DataFrame, name: str) -> DataFrame:
    """Cast to the declared schema of ``name``; columns the input lacks get their default."""
    schema = TABLE_SCHEMAS[name]
    present = set(df.columns)
    cols = []
    for f in schema.fields:
        if f.name in present:
            value = F.col(f.name)
        elif f.name in NOW_COLUMNS:
            value = F.current_timestamp()
        else:
            value = F.lit(ABSENT_DEFAULTS.get(f.name))
        cols.append(value.cast(f.dataType).alias(f.name))
    return df.select(*cols)


def bulk_load(spark: SparkSession, source_dir: str, target_dir: str, truncate: bool = False) -> DataFrame:
    """Load the three tables of ``source_dir`` into ``target_dir``; one row per loaded table.

    With ``truncate`` every target is emptied first, otherwise rows are
    appended. A missing input table loads nothing and has no row. ``rows_loaded`` is the number of rows
    the write committed, read from the written files' metadata.
    """
    loaded = []
    for name in LOAD_ORDER:
        src, target = table_path(source_dir, name), os.path.join(target_dir, name)
        if not table_exists(spark, src):
            if truncate and table_exists(spark, target):
                spark.createDataFrame([], TABLE_SCHEMAS[name]).write.mode("overwrite").parquet(target)
            continue
        before = spark.read.parquet(target).count() if (not truncate and table_exists(spark, target)) else 0
        rows = conform_table(spark.read.parquet(src), name)
        rows.write.mode("overwrite" if truncate else "append").parquet(target)
        after = spark.read.parquet(target).count()
        loaded.append((name, after - before))
    return spark.createDataFrame(loaded, "table_name string, rows_loaded long")
