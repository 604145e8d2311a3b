"""Weekly student features: aggregation, rolling trends, attributes and label.

The chain is one lazy plan: clean events are aggregated per student and
week (partial aggregation before the shuffle, so a very active account does
not overload a task), rolling windows run per student over the weekly panel
(one row per active week, so a window partition is never larger than the
number of weeks), and student attributes arrive through a join that the
optimizer broadcasts when the student table is small enough.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from edupulse.functions.expressions import (
    engagement_score,
    gender_code,
    is_dropped_out,
    round_even,
    week_start,
)
from edupulse.schemas import CORE_MEASURES, WEEKLY_MEASURES
from edupulse.session import cut_lineage

WEEKLY_COLUMNS = ["student_id", "week_start"] + WEEKLY_MEASURES

STUDENT_COLUMNS = [
    "cohort_id", "entry_grade", "has_job", "scholarship", "distance_km", "age", "gender",
    "status", "dropout_date",
]

# Defaults for missing student attributes of the feature table.
STUDENT_DEFAULTS = {
    "cohort_id": 1,
    "entry_grade": 12.0,
    "has_job": 0,
    "scholarship": 0,
    "distance_km": 0.0,
    "age": 23,
}

FEATURE_COLUMNS = (
    WEEKLY_COLUMNS
    + [f"{c}_trend4" for c in CORE_MEASURES]
    + [f"{c}_delta" for c in CORE_MEASURES]
    + STUDENT_COLUMNS[:-3]
    + ["gender", "status", "dropout_date", "label_dropout", "gender_enc"]
)


def _count_type(*types: str) -> Column:
    return F.count_if(F.col("event_type").isin(list(types))).cast("int")


def weekly_sums(events: DataFrame) -> DataFrame:
    """Sums and counts per student and week from which the weekly measures follow; sums of parts of the events add up.

    Scores are summed as decimals so the result does not depend on the order
    of addition. Rows with a null student or week are ignored.
    """
    ev = events if "week_start" in events.columns else events.withColumn("week_start", week_start("event_ts"))
    ev = ev.filter(F.col("student_id").isNotNull() & F.col("week_start").isNotNull())
    is_login = F.col("event_type") == F.lit("login")
    return ev.groupBy("student_id", "week_start").agg(
        _count_type("login").alias("login_count"),
        F.sum(F.when(is_login, F.col("duration_sec").cast("long"))).alias("_login_sec"),
        _count_type("video_view").alias("videos_watched"),
        _count_type("quiz_attempt").alias("quiz_attempts"),
        F.count_if(F.col("event_type") == F.lit("quiz_pass")).alias("_passes"),
        F.sum(F.col("score").cast("decimal(14,2)")).alias("_score_sum"),
        F.count("score").alias("_score_n"),
        _count_type("forum_post", "forum_reply").alias("forum_posts"),
        _count_type("assignment_submit").alias("assignments_on_time"),
        _count_type("assignment_late").alias("assignments_late"),
    )


def merge_weekly_sums(parts: DataFrame) -> DataFrame:
    """One row per student and week from sums of several parts of the events."""
    sums = [F.sum(f.name).cast(f.dataType).alias(f.name) for f in parts.schema if f.name not in ("student_id", "week_start")]
    return parts.groupBy("student_id", "week_start").agg(*sums)


def weekly_measures(sums: DataFrame) -> DataFrame:
    """The nine weekly measures from their sums; see :func:`weekly_features`."""
    return sums.select(
        "student_id",
        "week_start",
        "login_count",
        F.coalesce(round_even(F.col("_login_sec").cast("double") / F.lit(60.0), 2), F.lit(0.0)).alias("total_time_min"),
        "videos_watched",
        "quiz_attempts",
        round_even(F.try_divide(F.col("_passes").cast("double"), F.col("quiz_attempts").cast("double")), 4).alias(
            "quiz_pass_rate"
        ),
        round_even(F.try_divide(F.col("_score_sum").cast("double"), F.col("_score_n").cast("double")), 2).alias(
            "avg_score"
        ),
        "forum_posts",
        "assignments_on_time",
        "assignments_late",
    )


def weekly_features(events: DataFrame) -> DataFrame:
    """One row of nine measures per student and active week.

    Counts of logins, videos, quiz attempts, forum posts and replies, on-time
    and late assignments; minutes of login sessions (2 places, 0 when none);
    quiz pass rate as passes over attempts (4 places, uncapped, null without
    attempts); mean of every non-null score (2 places).
    """
    return weekly_measures(weekly_sums(events))


def student_window() -> Window:
    return Window.partitionBy("student_id").orderBy("week_start")


def add_rolling_features(weekly: DataFrame, measures: list[str] = CORE_MEASURES) -> DataFrame:
    """Add ``c_trend4`` (mean of this and the 3 previous rows) and ``c_delta`` (change from the previous row)."""
    w = student_window()
    frame = w.rowsBetween(-3, 0)
    out = weekly
    for c in measures:
        out = out.withColumn(f"{c}_trend4", F.avg(F.col(c).cast("double")).over(frame))
    for c in measures:
        out = out.withColumn(f"{c}_delta", (F.col(c).cast("double") - F.lag(F.col(c).cast("double")).over(w)))
    return out


def merge_student_info(features: DataFrame, students: DataFrame) -> DataFrame:
    """Attach student attributes, the dropout label and the gender code.

    Missing attributes, also for unknown students, take the defaults of
    ``STUDENT_DEFAULTS``. When any joined row has a dropout date, a row is
    labelled 1 if the student dropped out and the date is on or after the
    week; otherwise every week of a dropped-out student is labelled 1.
    """
    s = students.select(
        "student_id",
        *[F.col(c).alias(f"_s_{c}") for c in STUDENT_COLUMNS],
    )
    j = features.join(s, "student_id", "left")
    any_date = j.agg(F.max(F.col("_s_dropout_date").isNotNull().cast("int")).alias("_any_date"))
    j = j.crossJoin(F.broadcast(any_date))
    dropped = is_dropped_out("_s_status")
    dated_label = dropped & F.coalesce(F.col("_s_dropout_date") >= F.col("week_start"), F.lit(False))
    label = F.when(F.coalesce(F.col("_any_date"), F.lit(0)) == 1, dated_label).otherwise(dropped)
    out = j.select(
        *features.columns,
        F.coalesce(F.col("_s_cohort_id"), F.lit(STUDENT_DEFAULTS["cohort_id"])).cast("int").alias("cohort_id"),
        F.coalesce(F.col("_s_entry_grade").cast("double"), F.lit(STUDENT_DEFAULTS["entry_grade"])).alias("entry_grade"),
        F.coalesce(F.col("_s_has_job").cast("int"), F.lit(STUDENT_DEFAULTS["has_job"])).alias("has_job"),
        F.coalesce(F.col("_s_scholarship").cast("int"), F.lit(STUDENT_DEFAULTS["scholarship"])).alias("scholarship"),
        F.coalesce(F.col("_s_distance_km").cast("double"), F.lit(STUDENT_DEFAULTS["distance_km"])).alias("distance_km"),
        F.coalesce(F.col("_s_age").cast("int"), F.lit(STUDENT_DEFAULTS["age"])).alias("age"),
        F.col("_s_gender").alias("gender"),
        F.col("_s_status").alias("status"),
        F.col("_s_dropout_date").alias("dropout_date"),
        label.cast("int").alias("label_dropout"),
        gender_code("_s_gender").alias("gender_enc"),
    )
    return out


def build_feature_table(events: DataFrame, students: DataFrame) -> DataFrame:
    """Clean events to the wide weekly feature table (30 columns)."""
    weekly = cut_lineage(weekly_features(events))  # read for the features and for the label rule
    return merge_student_info(add_rolling_features(weekly), students).select(*FEATURE_COLUMNS)


def recent_weeks(weekly: DataFrame, n_weeks: int = 4) -> DataFrame:
    """Rows of the latest ``n_weeks + 1`` calendar weeks of the data; 0 keeps all."""
    if n_weeks <= 0:
        return weekly
    weekly = cut_lineage(weekly)  # read for the latest week and for its rows
    latest = weekly.agg(F.max("week_start").alias("_max_week"))
    return (
        weekly.crossJoin(F.broadcast(latest))
        .filter(F.col("week_start") >= F.date_sub(F.col("_max_week"), 7 * n_weeks))
        .drop("_max_week")
    )


def feature_summary(features: DataFrame) -> DataFrame:
    """Rows, distinct students, distinct weeks and the mean dropout label."""
    return features.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("student_id").alias("n_students"),
        F.count_distinct("week_start").alias("n_weeks"),
        F.avg(F.col("label_dropout").cast("double")).alias("positive_rate"),
    )


def latest_rows(df: DataFrame, key: str = "student_id", order: str = "week_start") -> DataFrame:
    """Each key's row with the greatest ``order`` value (keys and order unique together)."""
    w = Window.partitionBy(key).orderBy(F.col(order).desc())
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def latest_features(features: DataFrame) -> DataFrame:
    """Each student's own most recent feature row."""
    return latest_rows(features)


def with_engagement(weekly: DataFrame) -> DataFrame:
    return weekly.withColumn("engagement_score", engagement_score())


def last_known_values(weekly: DataFrame) -> DataFrame:
    """Per student, the last non-null value of each measure and of the engagement score."""
    w = with_engagement(weekly)
    cols = WEEKLY_MEASURES + ["engagement_score"]
    return w.groupBy("student_id").agg(
        *[F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col("week_start"))).alias(c) for c in cols]
    )


def least_engaged_latest_week(features: DataFrame) -> DataFrame:
    """Students ranked by the engagement of their own latest week, least engaged first."""
    from edupulse.functions.positions import with_position

    latest = latest_features(features).select(
        "student_id",
        "week_start",
        engagement_score().alias("engagement_score"),
        *[f"{c}_trend4" for c in CORE_MEASURES],
        *[f"{c}_delta" for c in CORE_MEASURES],
    )
    ranked = with_position(latest, ["engagement_score", "student_id"], name="_pos")
    return ranked.withColumn("rank", (F.col("_pos") + 1).cast("int")).drop("_pos")


def source_feature_table(panel: DataFrame, students: DataFrame) -> DataFrame:
    """Feature table of a weekly panel from an outside source, whose label is already known.

    ``panel`` has the weekly columns and ``label_dropout``; ``students`` the
    student records of the same source. Trends and deltas are those of
    ``build_feature_table``; attributes of students without a record take the
    defaults of ``STUDENT_DEFAULTS``, and the source has no distance or
    dropout date.
    """
    s = students.select(
        "student_id",
        *[F.col(c).alias(f"_s_{c}") for c in ["cohort_id", "entry_grade", "has_job", "scholarship", "age", "gender", "status"]],
    )
    j = add_rolling_features(panel).join(s, "student_id", "left")
    d = STUDENT_DEFAULTS
    out = j.select(
        *WEEKLY_COLUMNS,
        *[f"{c}_trend4" for c in CORE_MEASURES],
        *[f"{c}_delta" for c in CORE_MEASURES],
        F.coalesce(F.col("_s_cohort_id").cast("int"), F.lit(d["cohort_id"])).alias("cohort_id"),
        F.coalesce(F.col("_s_entry_grade").cast("double"), F.lit(d["entry_grade"])).alias("entry_grade"),
        F.coalesce(F.col("_s_has_job").cast("int"), F.lit(d["has_job"])).alias("has_job"),
        F.coalesce(F.col("_s_scholarship").cast("int"), F.lit(d["scholarship"])).alias("scholarship"),
        F.lit(d["distance_km"]).cast("double").alias("distance_km"),
        F.coalesce(F.col("_s_age").cast("int"), F.lit(d["age"])).alias("age"),
        F.col("_s_gender").alias("gender"),
        F.col("_s_status").alias("status"),
        F.lit(None).cast("date").alias("dropout_date"),
        F.col("label_dropout").cast("int").alias("label_dropout"),
        gender_code("_s_gender").alias("gender_enc"),
    )
    return out.select(*FEATURE_COLUMNS)
