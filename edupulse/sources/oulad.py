"""Open-university style source: registrations, clicks and assessments to platform tables.

The source has four files: registrations (one row per student, module and
presentation), virtual-learning-environment click rows, the assessment
catalogue and assessment submissions. Days are counted from the start of a
presentation; every presentation is laid on one calendar starting on
Monday 2020-02-03, so day ``d`` falls in week ``floor(d / 7)`` after it
(negative days in the first week).

Everything is a per-student or per-student-week aggregation with partial
aggregation before the shuffle; the only tables joined by value are the
assessment catalogue (one row per assessment) and the distinct
presentations (a handful of rows).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from edupulse.functions.expressions import clip, round_even
from edupulse.sources.tables import read_table

ORIGIN = "2020-02-03"

# Age given for each age band of the registrations; other bands get 28.
AGE_OF_BAND = {"0-35": 25, "35-55": 45, "55<=": 60}
DEFAULT_AGE = 28

# Final results that mean the student left the module, and those that mean they finished it.
DROPOUT_RESULTS = ["Withdrawn", "Fail"]
GRADUATE_RESULTS = ["Pass", "Distinction"]

PASS_MARK = 40.0


def week_of_day(day: Column) -> Column:
    """Monday of the week holding presentation day ``day`` (null counts as day 0)."""
    d = F.coalesce(day.cast("double"), F.lit(0.0))
    weeks = F.greatest(F.floor(d / 7), F.lit(0)).cast("int")
    return F.date_add(F.lit(ORIGIN).cast("date"), weeks * 7)


def first_registrations(info: DataFrame) -> DataFrame:
    """Each student's registration with the smallest line number."""
    fields = [c for c in info.columns if c not in ("id_student", "line_no")]
    first = info.groupBy("id_student").agg(F.min(F.struct("line_no", *fields)).alias("_r"))
    return first.select(F.col("id_student").alias("student_id"), "_r.*")


def _dropout(final_result: Column) -> Column:
    return final_result.isin(*DROPOUT_RESULTS)


def oulad_students(info: DataFrame) -> DataFrame:
    """One student record per registered student."""
    reg = first_registrations(info)
    presentations = reg.select("code_presentation").distinct()
    # One row per presentation, so the ordering window below stays small.
    ranked = presentations.withColumn(
        "_i", F.row_number().over(Window.orderBy("code_presentation")) - 1
    )
    reg = reg.join(F.broadcast(ranked), "code_presentation", "left")
    age = F.coalesce(
        *[F.when(F.col("age_band") == band, F.lit(a)) for band, a in AGE_OF_BAND.items()], F.lit(DEFAULT_AGE)
    )
    result = F.col("final_result")
    status = (
        F.when(_dropout(result), F.lit("dropped_out"))
        .when(result.isin(*GRADUATE_RESULTS), F.lit("graduated"))
        .otherwise(F.lit("enrolled"))
    )
    attempts = F.coalesce(F.col("num_of_prev_attempts"), F.lit(0))
    return reg.select(
        F.col("student_id").cast("long"),
        (F.pmod(F.col("_i"), F.lit(4)) + 1).cast("int").alias("cohort_id"),
        F.when(F.col("gender").isin("M", "F"), F.col("gender")).otherwise(F.lit("Other")).alias("gender"),
        age.cast("int").alias("age"),
        F.lit(False).alias("scholarship"),
        F.coalesce(F.col("disability") == "Y", F.lit(False)).alias("has_job"),
        F.least(F.greatest(F.lit(14) - attempts, F.lit(8)), F.lit(20)).cast("double").alias("entry_grade"),
        status.alias("status"),
        F.coalesce(_dropout(result), F.lit(False)).cast("int").alias("label_dropout"),
        F.format_string("oulad.%d@students.invalid", F.col("student_id")).alias("email"),
    )


def oulad_click_weeks(vle: DataFrame) -> DataFrame:
    """Weekly login, time and video proxies from click rows."""
    weekly = vle.groupBy(F.col("id_student").alias("student_id"), week_of_day(F.col("date")).alias("week_start")).agg(
        F.count("sum_click").alias("_rows"),
        F.coalesce(F.sum("sum_click"), F.lit(0)).alias("_total"),
    )
    total = F.col("_total").cast("double")
    return weekly.select(
        F.col("student_id").cast("long"),
        "week_start",
        F.least(F.col("_rows"), F.lit(15)).cast("int").alias("login_count"),
        round_even(clip(total / 2.0, 0.0, 600.0), 1).alias("total_time_min"),
        round_even(clip(total / 20.0, 0.0, 20.0), 0).cast("int").alias("videos_watched"),
    )


def _number(text: Column) -> Column:
    """Text read as a number; empty, '?' or unreadable text gives 0."""
    return F.coalesce(text.try_cast("double"), F.lit(0.0))


def oulad_assessment_weeks(submissions: DataFrame, assessments: DataFrame) -> DataFrame:
    """Weekly attempts, mean score and pass rate from assessment submissions."""
    catalogue = assessments.select("id_assessment", F.col("date").alias("_due"))
    rows = submissions.join(catalogue, "id_assessment", "left").select(
        F.col("id_student").alias("student_id"),
        week_of_day(_number(F.col("_due"))).alias("week_start"),
        _number(F.col("score")).alias("_score"),
    )
    weekly = rows.groupBy("student_id", "week_start").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("_score").alias("_sum"),
        F.sum((F.col("_score") >= PASS_MARK).cast("long")).alias("_passed"),
    )
    return weekly.select(
        F.col("student_id").cast("long"),
        "week_start",
        F.col("_n").cast("int").alias("quiz_attempts"),
        (F.col("_sum") / F.col("_n")).alias("avg_score"),
        round_even(F.col("_passed") / F.col("_n"), 4).alias("quiz_pass_rate"),
    )


def oulad_labels(info: DataFrame) -> DataFrame:
    """Dropout label per registered student, from the first registration."""
    reg = first_registrations(info)
    return reg.select("student_id", F.coalesce(_dropout(F.col("final_result")), F.lit(False)).cast("int").alias("_label"))


def oulad_weekly(info: DataFrame, vle: DataFrame, submissions: DataFrame, assessments: DataFrame) -> DataFrame:
    """The weekly panel: click weeks with assessment measures and the dropout label."""
    clicks = oulad_click_weeks(vle)
    tests = oulad_assessment_weeks(submissions, assessments)
    panel = clicks.join(tests, ["student_id", "week_start"], "left").join(oulad_labels(info), "student_id", "left")
    return panel.select(
        "student_id", "week_start", "login_count", "total_time_min", "videos_watched",
        F.coalesce(F.col("quiz_attempts"), F.lit(0)).cast("int").alias("quiz_attempts"),
        "quiz_pass_rate", "avg_score",
        F.lit(0).alias("forum_posts"), F.lit(0).alias("assignments_on_time"), F.lit(0).alias("assignments_late"),
        F.coalesce(F.col("_label"), F.lit(0)).cast("int").alias("label_dropout"),
    )


def read_oulad(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """The four raw files under their declared schemas."""
    names = ["oulad_info", "oulad_vle", "oulad_assessments", "oulad_submissions"]
    return {n: read_table(spark, source_dir, n) for n in names}
