"""Validation and deduplication of raw platform events.

Raw events arrive with dirty types, unknown students, missing keys and
redelivered copies. Ingestion keeps one copy per ``event_id`` of every row
that passes validation, adds the UTC week, and sends failing rows to a
quarantine with the first rule they break.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edupulse.functions.expressions import nan_to_null, norm, week_start
from edupulse.schemas import CLEAN_EVENTS, EVENT_TYPES
from edupulse.sources.tables import read_table, write_parquet_table

CLEAN_COLUMNS = [f.name for f in CLEAN_EVENTS.fields]

# Quarantine reasons, in the order the rules are checked.
NULL_KEY, UNKNOWN_STUDENT, BAD_TYPE = "null_key", "unknown_student", "bad_type"


def tag_events(events: DataFrame, students: DataFrame) -> DataFrame:
    """Add ``reason`` (null for a valid row) and the canonical type and week.

    The student check is a left join against the distinct student ids; the
    optimizer broadcasts the ids when their size allows it and otherwise
    uses a sort-merge join whose hot keys adaptive execution splits. Events
    without a student have no key to meet at; they join on their own id, so
    that they spread, and are rejected whatever they meet.
    """
    known = students.select(F.col("student_id").alias("_sid")).distinct().withColumn("_known", F.lit(True))
    tagged = events.join(known, F.coalesce(events["student_id"], events["event_id"]) == known["_sid"], "left").drop("_sid")
    canonical = norm("event_type")
    reason = (
        F.when(F.col("student_id").isNull() | F.col("event_ts").isNull(), F.lit(NULL_KEY))
        .when(F.col("_known").isNull(), F.lit(UNKNOWN_STUDENT))
        .when(~F.coalesce(canonical.isin(EVENT_TYPES), F.lit(False)), F.lit(BAD_TYPE))
    )
    return tagged.select(
        "event_id",
        "student_id",
        "module_id",
        F.when(reason.isNull(), canonical).otherwise(F.col("event_type")).alias("event_type"),
        "event_ts",
        week_start("event_ts").alias("week_start"),
        "duration_sec",
        nan_to_null("score").alias("score"),
        "attempt_number",
        "metadata",
        "created_at",
        reason.alias("reason"),
    )


@dataclass
class IngestResult:
    clean: DataFrame
    quarantine: DataFrame


def ingest_events(events: DataFrame, students: DataFrame) -> IngestResult:
    """Split raw events into the clean table and the quarantine, one row per event id.

    Copies of an event are identical, so any copy may be kept; the
    deduplication is a hash aggregate on ``event_id`` with map-side combine.
    """
    tagged = tag_events(events, students).dropDuplicates(["event_id"])
    clean = tagged.filter(F.col("reason").isNull()).select(*CLEAN_COLUMNS)
    quarantine = tagged.filter(F.col("reason").isNotNull())
    return IngestResult(clean=clean, quarantine=quarantine)


def clean_events(events: DataFrame, students: DataFrame) -> DataFrame:
    """The clean, deduplicated event table."""
    return ingest_events(events, students).clean


def ingest_lms_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean events of the ``lms_events`` and ``students`` tables under ``source_dir``."""
    return clean_events(read_table(spark, source_dir, "lms_events"), read_table(spark, source_dir, "students"))


def run_ingest(spark: SparkSession, source_dir: str, clean_path: str, quarantine_path: str) -> DataFrame:
    """Write the clean table partitioned by week and the quarantine; return the counts.

    Returns one row per outcome (``accepted`` or a quarantine reason) with
    its number of events.
    """
    result = ingest_events(read_table(spark, source_dir, "lms_events"), read_table(spark, source_dir, "students"))
    write_parquet_table(result.clean, clean_path, partition_by=["week_start"], sort_within=["student_id", "event_ts"])
    write_parquet_table(result.quarantine, quarantine_path)
    accepted = spark.read.parquet(clean_path).select(F.lit("accepted").alias("outcome"))
    rejected = spark.read.parquet(quarantine_path).select(F.col("reason").alias("outcome"))
    return accepted.unionByName(rejected).groupBy("outcome").agg(F.count(F.lit(1)).alias("n_events"))
