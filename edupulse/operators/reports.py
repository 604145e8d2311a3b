"""Reports behind the platform's dashboards and read APIs.

The reference point of each report is computed for every key at once
(every student, cohort or week), with filters as optional arguments, so one
distributed job serves all requests of a period.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from edupulse.functions.expressions import (
    engagement_score,
    is_dropped_out,
    round_even,
    round_ratio_half_up,
)
from edupulse.schemas import RISK_LABELS
from edupulse.session import cut_lineage

# Display bands of the engagement score: lower edge and color, from low to high.
ENGAGEMENT_BANDS = [(0, "#dc3545"), (30, "#fd7e14"), (55, "#ffc107"), (75, "#28a745")]


def engagement_band(scored: DataFrame, score_col: str = "engagement_score") -> DataFrame:
    """Add ``band_lower`` and ``band_color``: bands [0,30), [30,55), [55,75), [75,100]."""
    s = F.col(score_col)
    lower = F.lit(None).cast("int")
    color = F.lit(None).cast("string")
    for edge, hex_color in ENGAGEMENT_BANDS:
        lower = F.when(s >= edge, F.lit(edge)).otherwise(lower)
        color = F.when(s >= edge, F.lit(hex_color)).otherwise(color)
    first_edge, first_color = ENGAGEMENT_BANDS[0]
    lower = F.when(s < first_edge, F.lit(first_edge)).otherwise(lower)
    color = F.when(s < first_edge, F.lit(first_color)).otherwise(color)
    return scored.withColumn("band_lower", lower.cast("int")).withColumn("band_color", color)



def exact_mean(c: str | Column, scale: int) -> Column:
    """Mean of values with at most ``scale`` decimals, summed exactly as decimals."""
    x = F.col(c) if isinstance(c, str) else c
    total = F.sum(x.cast(f"decimal(30,{scale})"))
    return F.try_divide(total.cast("double"), F.count(x).cast("double"))


def _units(c: str, scale: int) -> Column:
    """A value with ``scale`` decimals as an exact integer count of units."""
    return F.rint(F.col(c).cast("double") * F.lit(float(10 ** scale))).cast("long")


def page(df: DataFrame, order: list[Column], limit: int, offset: int = 0) -> DataFrame:
    """One page of ``df`` in ``order`` with ``row_num`` (offset + 1 onward) and the unpaged ``total``.

    The page is a top-k (at most ``offset + limit`` rows leave each task);
    the total is a one-row aggregate joined to the page.
    """
    total = df.agg(F.count(F.lit(1)).alias("total"))
    rows = df.orderBy(*order).offset(offset).limit(limit) if offset else df.orderBy(*order).limit(limit)
    numbered = rows.withColumn("row_num", (F.row_number().over(Window.orderBy(*order)) + F.lit(offset)).cast("int"))
    return numbered.crossJoin(F.broadcast(total))


def student_counts(students: DataFrame) -> DataFrame:
    """Per cohort: total, active (non-null status other than dropped out) and dropped-out students."""
    dropped = is_dropped_out("status")
    return students.groupBy("cohort_id").agg(
        F.count(F.lit(1)).alias("total_students"),
        F.count_if(F.col("status").isNotNull() & ~dropped).alias("active_students"),
        F.count_if(dropped).alias("dropout_count"),
    )


COHORT_COLUMNS = ["cohort_id", "name", "program", "start_date", "end_date", "capacity"]


def _cohort_counts(cohorts: DataFrame, students: DataFrame) -> DataFrame:
    j = cohorts.select(*COHORT_COLUMNS).join(student_counts(students), "cohort_id", "left")
    return j.select(
        *COHORT_COLUMNS,
        F.coalesce(F.col("total_students"), F.lit(0)).cast("long").alias("total_students"),
        F.coalesce(F.col("active_students"), F.lit(0)).cast("long").alias("active_students"),
        F.coalesce(F.col("dropout_count"), F.lit(0)).cast("long").alias("dropout_count"),
    ).withColumn("dropout_rate", round_ratio_half_up("dropout_count", "total_students", 4))


def cohort_summary(cohorts: DataFrame, students: DataFrame) -> DataFrame:
    """Per cohort: student counts and dropout rate (4 places), newest cohort first.

    The cohort table is a dimension (one row per cohort), so numbering it
    with a single ordered window is cheap.
    """
    out = _cohort_counts(cohorts, students)
    w = Window.orderBy(F.col("start_date").desc(), F.col("cohort_id"))
    return out.withColumn("row_num", F.row_number().over(w).cast("int"))


def cohort_stats(cohorts: DataFrame, students: DataFrame, weekly: DataFrame) -> DataFrame:
    """Cohort summary plus mean weekly logins and mean score over the cohort's student-weeks.

    Students and weeks are aggregated separately before the join, so counts
    are of students; means are exact ratios rounded half away from zero.
    """
    base = _cohort_counts(cohorts, students)
    member = students.select("student_id", "cohort_id")
    wk = weekly.join(member, "student_id").groupBy("cohort_id").agg(
        F.sum(F.col("login_count").cast("long")).alias("_logins"),
        F.count(F.lit(1)).alias("_rows"),
        F.sum(_units("avg_score", 2)).alias("_score_units"),
        F.count("avg_score").alias("_scores"),
    )
    j = base.join(wk, "cohort_id", "left")
    return j.select(
        *base.columns,
        round_ratio_half_up("_logins", "_rows", 2).alias("avg_login_week"),
        round_ratio_half_up("_score_units", F.col("_scores") * F.lit(100), 2).alias("avg_score"),
    )


def _labels_frame(df_spark, labels: list[str]) -> DataFrame:
    return df_spark.createDataFrame([(label, i + 1) for i, label in enumerate(labels)], "risk_label string, _pos int")


def cohort_risk_distribution(cohorts: DataFrame, students: DataFrame, latest: DataFrame) -> DataFrame:
    """Students per cohort and latest stored risk label; all four labels, zero-filled."""
    counts = (
        students.select("student_id", "cohort_id")
        .join(latest.select("student_id", "risk_label"), "student_id")
        .filter(F.col("risk_label").isin(RISK_LABELS))
        .groupBy("cohort_id", "risk_label")
        .agg(F.count(F.lit(1)).alias("n_students"))
    )
    grid = cohorts.select("cohort_id").crossJoin(F.broadcast(_labels_frame(cohorts.sparkSession, RISK_LABELS)))
    return grid.join(counts, ["cohort_id", "risk_label"], "left").select(
        "cohort_id", "risk_label", F.coalesce(F.col("n_students"), F.lit(0)).cast("long").alias("n_students")
    )


def _cohort_weeks(scored: DataFrame, students: DataFrame) -> DataFrame:
    member = students.filter(F.col("cohort_id").isNotNull()).select("student_id", "cohort_id")
    return scored.join(member, "student_id")


def cohort_weekly_engagement(
    scored: DataFrame, students: DataFrame, n_weeks: int = 16, approximate: bool = False
) -> DataFrame:
    """Per cohort and week, for the cohort's latest ``n_weeks`` weeks: mean logins, minutes, pass rate, median risk.

    With ``approximate`` the median is ``percentile_approx`` (a value of the
    group within 1/10,000 of the middle rank), whose memory does not grow
    with the group.
    """
    rows = _cohort_weeks(scored, students)
    risk = F.col("dropout_risk_score")
    median = F.percentile_approx(risk, 0.5, 10000) if approximate else F.percentile(risk, F.lit(0.5))
    agg = rows.groupBy("cohort_id", "week_start").agg(
        F.sum(F.col("login_count").cast("long")).alias("_logins"),
        F.count(F.lit(1)).alias("_rows"),
        F.sum(_units("total_time_min", 2)).alias("_minutes"),
        F.sum(_units("quiz_pass_rate", 4)).alias("_pass"),
        F.count("quiz_pass_rate").alias("_npass"),
        median.alias("_median"),
    )
    w = Window.partitionBy("cohort_id").orderBy(F.col("week_start").desc())
    recent = agg.withColumn("_rk", F.row_number().over(w)).filter(F.col("_rk") <= n_weeks)
    return recent.select(
        "cohort_id",
        "week_start",
        round_ratio_half_up("_logins", "_rows", 2).alias("avg_logins"),
        round_ratio_half_up("_minutes", F.col("_rows") * F.lit(100), 2).alias("avg_time_min"),
        round_ratio_half_up("_pass", F.col("_npass") * F.lit(10000), 4).alias("avg_quiz_pass"),
        round_even(F.col("_median").cast("double"), 4).alias("dropout_risk_p50"),
    )


def weekly_metrics(rows: DataFrame, keys: list[str]) -> DataFrame:
    """The four forecast metrics per group, unrounded: mean logins, minutes, pass rate, median risk."""
    return rows.groupBy(*keys).agg(
        exact_mean(F.col("login_count"), 0).alias("avg_logins"),
        exact_mean(F.col("total_time_min"), 2).alias("avg_time_min"),
        exact_mean(F.col("quiz_pass_rate"), 4).alias("avg_quiz_pass_rate"),
        F.percentile(F.col("dropout_risk_score"), F.lit(0.5)).alias("dropout_risk_p50"),
        F.count(F.lit(1)).alias("n_students"),
    )


def engagement_history(scored: DataFrame) -> DataFrame:
    """Per week over all weekly rows: the four forecast metrics, for history charts."""
    return weekly_metrics(scored.withColumnRenamed("week_start", "ds"), ["ds"]).drop("n_students")


def cohort_series(scored: DataFrame, students: DataFrame, scored_only: bool = True) -> DataFrame:
    """Per cohort and week: the four forecast metrics and the row count, the forecast input."""
    rows = _cohort_weeks(scored, students)
    if scored_only:
        rows = rows.filter(F.col("dropout_risk_score").isNotNull())
    return weekly_metrics(rows.withColumnRenamed("week_start", "ds"), ["cohort_id", "ds"])


def dropout_by_cohort(cohorts: DataFrame, students: DataFrame) -> DataFrame:
    """Dropouts and percentage per cohort name as stored, lowest rate first."""
    j = students.select("cohort_id", "status").join(cohorts.select("cohort_id", "name"), "cohort_id")
    agg = j.groupBy("name").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(is_dropped_out("status")).alias("dropouts"),
    )
    agg = agg.withColumn(
        "dropout_pct", round_even(F.lit(100.0) * F.col("dropouts").cast("double") / F.col("total").cast("double"), 1)
    )
    w = Window.orderBy("dropout_pct", "name")
    return agg.withColumn("row_num", F.row_number().over(w).cast("int"))


def risk_distribution(students: DataFrame, latest: DataFrame) -> DataFrame:
    """Students per latest stored risk label, critical first, with their share; four rows."""
    counts = (
        students.select("student_id")
        .join(latest.select("student_id", "risk_label"), "student_id")
        .filter(F.col("risk_label").isin(RISK_LABELS))
        .groupBy("risk_label")
        .agg(F.count(F.lit(1)).alias("n_students"))
    )
    labels = _labels_frame(students.sparkSession, list(reversed(RISK_LABELS)))
    j = labels.join(counts, "risk_label", "left").withColumn(
        "n_students", F.coalesce(F.col("n_students"), F.lit(0)).cast("long")
    )
    total = F.sum("n_students").over(Window.partitionBy(F.lit(1)))
    return j.select(
        "risk_label",
        "n_students",
        F.try_divide(F.col("n_students").cast("double"), total.cast("double")).alias("share"),
        F.col("_pos").cast("int").alias("row_num"),
    )


def global_kpis(
    students: DataFrame, last_values: DataFrame, alerts: DataFrame, latest: DataFrame
) -> DataFrame:
    """One row of platform indicators."""
    s = students.agg(
        F.count(F.lit(1)).alias("n_total"),
        F.count_if(is_dropped_out("status")).alias("n_dropout"),
    )
    s = s.select(
        "n_total",
        (F.col("n_total") - F.col("n_dropout")).alias("n_active"),
        "n_dropout",
        (F.col("n_dropout").cast("double") / F.greatest(F.col("n_total"), F.lit(1)).cast("double")).alias(
            "dropout_rate"
        ),
    )
    eng = last_values.agg(F.avg("engagement_score").alias("avg_engagement"))
    open_n = alerts.agg(F.count_if(F.col("resolved_at").isNull()).alias("n_open_alerts"))
    labels = (
        students.select("student_id")
        .join(latest.select("student_id", "risk_label"), "student_id")
        .agg(*[F.count_if(F.col("risk_label") == F.lit(lb)).alias(f"n_{lb}") for lb in reversed(RISK_LABELS)])
    )
    return s.crossJoin(eng).crossJoin(open_n).crossJoin(labels)


def list_students(
    students: DataFrame,
    latest: DataFrame,
    cohort_id: int | None = None,
    status: str | None = None,
    risk_label: str | None = None,
    limit: int = 50,
    offset: int = 0,
) -> DataFrame:
    """One page of students with their latest prediction, by id, with the unpaged total."""
    if not 1 <= limit <= 500:
        raise ValueError("limit must be within 1-500")
    j = students.join(latest.select("student_id", "dropout_prob", "risk_label", "predicted_at", "model_version"), "student_id", "left")
    if cohort_id is not None:
        j = j.filter(F.col("cohort_id") == F.lit(cohort_id))
    if status is not None:
        j = j.filter(F.col("status") == F.lit(status))
    if risk_label is not None:
        j = j.filter(F.col("risk_label") == F.lit(risk_label))
    j = j.select(
        "student_id", "cohort_id", "first_name", "last_name", "email", "age", "status", "enrollment_date",
        "dropout_prob", "risk_label", "predicted_at", "model_version",
    )
    return page(j, [F.col("student_id")], limit, offset)


def list_predictions(
    predictions: DataFrame,
    student_id: int | None = None,
    risk_label: str | None = None,
    limit: int = 100,
    offset: int = 0,
) -> DataFrame:
    """One page of the prediction history, newest first, with the unpaged total."""
    if not 1 <= limit <= 1000:
        raise ValueError("limit must be within 1-1000")
    df = predictions
    if student_id is not None:
        df = df.filter(F.col("student_id") == F.lit(student_id))
    if risk_label is not None:
        df = df.filter(F.col("risk_label") == F.lit(risk_label))
    df = df.select(
        "prediction_id", "student_id", "model_version", F.col("dropout_prob").cast("double").alias("dropout_prob"),
        "risk_label", "predicted_at",
    )
    return page(df, [F.col("predicted_at").desc(), F.col("prediction_id").desc()], limit, offset)


TREND_FIELDS = ["login_count", "total_time_min", "quiz_pass_rate", "avg_score", "forum_posts", "dropout_risk_score"]


def student_trend(scored: DataFrame, n_weeks: int = 12) -> DataFrame:
    """Each student's last ``n_weeks`` weekly rows, newest first (``week_rank`` 1)."""
    if not 1 <= n_weeks <= 52:
        raise ValueError("n_weeks must be within 1-52")
    w = Window.partitionBy("student_id").orderBy(F.col("week_start").desc())
    ranked = scored.withColumn("week_rank", F.row_number().over(w).cast("int")).filter(F.col("week_rank") <= n_weeks)
    return ranked.select("student_id", "week_start", "week_rank", *TREND_FIELDS)


def student_detail(students: DataFrame, latest: DataFrame, scored: DataFrame, n_weeks: int = 12) -> DataFrame:
    """Every student with the latest prediction and the recent weekly rows as a nested list."""
    trend = student_trend(scored, n_weeks)
    nested = trend.groupBy("student_id").agg(
        F.sort_array(F.collect_list(F.struct("week_rank", "week_start", *TREND_FIELDS))).alias("_t")
    )
    fields = ["week_start", *TREND_FIELDS]
    nested = nested.select(
        "student_id",
        F.transform("_t", lambda x: F.struct(*[x[f].alias(f) for f in fields])).alias("trend"),
    )
    base = students.select(
        "student_id", "uuid", "cohort_id", "first_name", "last_name", "email", "age", "gender", "status",
        "enrollment_date", "dropout_date",
    )
    lp = latest.select("student_id", "prediction_id", "dropout_prob", "risk_label", "predicted_at", "model_version")
    j = base.join(lp, "student_id", "left").join(nested, "student_id", "left")
    empty = F.array().cast(nested.schema["trend"].dataType)
    return j.withColumn("trend", F.coalesce(F.col("trend"), empty))


def top_at_risk(students: DataFrame, latest: DataFrame, n: int = 10) -> DataFrame:
    """Per cohort, the ``n`` highest latest probabilities among high and critical students.

    A ranked window with a limit becomes a per-group top-k before the
    shuffle, so a large cohort sends only ``n`` rows per task.
    """
    j = (
        students.filter(F.col("cohort_id").isNotNull())
        .select("student_id", "cohort_id", "first_name", "last_name")
        .join(latest.filter(F.col("risk_label").isin("high", "critical")).select("student_id", "dropout_prob", "risk_label"), "student_id")
    )
    w = Window.partitionBy("cohort_id").orderBy(F.col("dropout_prob").desc(), F.col("student_id"))
    return (
        j.withColumn("rank", F.row_number().over(w).cast("int"))
        .filter(F.col("rank") <= n)
        .select("cohort_id", "rank", "student_id", "first_name", "last_name", "dropout_prob", "risk_label")
    )


def student_progress(students: DataFrame, weekly: DataFrame, default_engagement: float = 50.0) -> DataFrame:
    """Each student's weekly history for display, with the current engagement (50 without history)."""
    wk = weekly.select(
        "student_id",
        "week_start",
        engagement_score().alias("engagement_score"),
        F.coalesce(F.col("avg_score"), F.lit(0.0)).alias("score"),
        (F.lit(100.0) * F.coalesce(F.col("quiz_pass_rate"), F.lit(0.0))).alias("pass_pct"),
        "total_time_min",
    )
    j = students.select("student_id").join(wk, "student_id", "left")
    w = Window.partitionBy("student_id").orderBy("week_start")
    last = Window.partitionBy("student_id")
    out = j.withColumn(
        "week_num", F.when(F.col("week_start").isNotNull(), F.row_number().over(w)).cast("int")
    ).withColumn(
        "current_engagement",
        F.coalesce(F.max_by("engagement_score", "week_start").over(last), F.lit(default_engagement)),
    )
    return out.select("student_id", "week_start", "week_num", "engagement_score", "score", "pass_pct", "total_time_min", "current_engagement")


def engagement_heatmap(
    students: DataFrame, latest: DataFrame, weekly: DataFrame, n_students: int = 40, n_weeks: int = 8
) -> DataFrame:
    """Engagement of the riskiest students over the latest weeks, 0 where a student has no row.

    Both selections are top-k queries, so the filled grid holds at most
    ``n_students * n_weeks`` cells and the cross join stays that small.
    """
    weekly = cut_lineage(weekly)  # read for the weeks and for the cells
    probs = students.select("student_id").join(latest.select("student_id", "dropout_prob"), "student_id").filter(
        F.col("dropout_prob").isNotNull()
    )
    chosen = probs.orderBy(F.col("dropout_prob").desc(), F.col("student_id")).limit(n_students).select("student_id")
    weeks = weekly.select("week_start").distinct().orderBy(F.col("week_start").desc()).limit(n_weeks)
    cells = (
        weekly.join(F.broadcast(chosen), "student_id", "left_semi")
        .join(F.broadcast(weeks), "week_start", "left_semi")
        .select("student_id", "week_start", engagement_score().alias("engagement_score"))
    )
    kept_students = cells.select("student_id").distinct()
    kept_weeks = cells.select("week_start").distinct()
    grid = kept_students.crossJoin(kept_weeks)
    return grid.join(cells, ["student_id", "week_start"], "left").select(
        "student_id", "week_start", F.coalesce(F.col("engagement_score"), F.lit(0.0)).alias("engagement_score")
    )


def student_overview(students: DataFrame, latest: DataFrame, clusters: DataFrame) -> DataFrame:
    """Students with their cluster and latest prediction, the table behind the dashboards."""
    base = students.select("student_id", "cohort_id", "gender", "status", "scholarship", "age")
    lp = latest.select("student_id", "dropout_prob", "risk_label", "predicted_at")
    cl = clusters.select("student_id", "cluster_id", "cluster_name")
    return base.join(cl, "student_id", "left").join(lp, "student_id", "left").select(
        "student_id", "cohort_id", "gender", "status", "scholarship", "age", "cluster_id", "cluster_name",
        "dropout_prob", "risk_label", "predicted_at",
    )


def mean_risk_by_attribute(overview: DataFrame) -> DataFrame:
    """Mean latest probability and its count by gender and by scholarship."""
    longer = overview.select(
        F.col("dropout_prob"),
        F.explode(
            F.array(
                F.struct(F.lit("gender").alias("attribute"), F.col("gender").alias("group_value")),
                F.struct(
                    F.lit("scholarship").alias("attribute"),
                    F.when(F.col("scholarship"), F.lit("True"))
                    .when(~F.col("scholarship"), F.lit("False"))
                    .alias("group_value"),
                ),
            )
        ).alias("_a"),
    ).select("_a.attribute", "_a.group_value", "dropout_prob")
    return (
        longer.filter(F.col("group_value").isNotNull())
        .groupBy("attribute", "group_value")
        .agg(
            F.try_divide(F.sum(F.col("dropout_prob").cast("decimal(30,4)")).cast("double"), F.count("dropout_prob").cast("double")).alias("mean_prob"),
            F.count("dropout_prob").alias("n"),
        )
    )


def cohort_weeks(
    weekly: DataFrame,
    students: DataFrame,
    cohorts: DataFrame,
    cohort_name: str | None = None,
    student_id: int | None = None,
) -> DataFrame:
    """Weekly rows of one cohort, chosen by exact cohort name or by one of its students."""
    if (cohort_name is None) == (student_id is None):
        raise ValueError("give exactly one of cohort_name or student_id")
    if cohort_name is not None:
        ids = cohorts.filter(F.col("name") == F.lit(cohort_name)).select("cohort_id")
    else:
        ids = students.filter((F.col("student_id") == F.lit(student_id)) & F.col("cohort_id").isNotNull()).select(
            "cohort_id"
        )
    members = students.join(ids, "cohort_id", "left_semi").select("student_id")
    return weekly.join(members, "student_id", "left_semi")


def active_students_by_week(events: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Approximate distinct active students per week and event type, plus ``all`` per week.

    HyperLogLog++ sketches merge across tasks, so memory per group stays
    fixed however many students are active.
    """
    by_type = events.groupBy("week_start", "event_type").agg(
        F.approx_count_distinct("student_id", relative_error).alias("active_students")
    )
    total = events.groupBy("week_start").agg(
        F.approx_count_distinct("student_id", relative_error).alias("active_students")
    ).select("week_start", F.lit("all").alias("event_type"), "active_students")
    return by_type.unionByName(total).withColumn("active_students", F.col("active_students").cast("long"))
