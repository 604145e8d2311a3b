"""How long students study at a stretch, and which accounts several people use at once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from edupulse.functions.expressions import utc_date

LONGEST_SEC = 86_400  # longer durations are faulty
BREAK_MIN = 30  # a longer pause ends a study session
SECOND, MINUTE, DAY = 1_000_000, 60_000_000, 86_400_000_000  # in microseconds


def _merged(spans: DataFrame, break_min: int, *within: Column) -> DataFrame:
    """Join a student's spans that lie at most ``break_min`` minutes apart, optionally only within a further key."""
    reach = F.unix_micros("session_end") - F.unix_micros("session_start") + break_min * MINUTE + 1  # a session window leaves out its end
    window = F.session_window("session_start", F.make_interval(secs=(reach / SECOND).cast("decimal(18,6)")))
    merged = spans.groupBy("student_id", *within, window).agg(
        F.min("session_start").alias("_start"), F.max("session_end").alias("_end"), F.sum("n_events").alias("n_events")
    )
    return merged.select("student_id", F.col("_start").alias("session_start"), F.col("_end").alias("session_end"), "n_events")


def study_sessions(events: DataFrame, break_min: int = BREAK_MIN) -> DataFrame:
    """Each student's stretches of activity: clean events with pauses of at most ``break_min`` minutes.

    An event lasts as long as its duration says; a missing, negative or
    impossible one counts as 0. Events are joined within each day first, so
    that little is left of a very busy account when its days are joined.
    """
    seconds = F.when(F.col("duration_sec").between(0, LONGEST_SEC), F.col("duration_sec")).otherwise(0).cast("long")
    end = F.timestamp_micros(F.unix_micros("event_ts") + seconds * SECOND)
    spans = events.select("student_id", F.col("event_ts").alias("session_start"), end.alias("session_end"), F.lit(1).cast("long").alias("n_events"))
    minutes = (F.unix_micros("session_end") - F.unix_micros("session_start")) / MINUTE
    return _merged(_merged(spans, break_min, utc_date("session_start")), break_min).withColumn("minutes", minutes)


def shared_accounts(events: DataFrame) -> DataFrame:
    """Accounts with at least two logins open at the same moment, and how much of their time that is.

    ``events`` are clean events. A login is open from its start until its
    duration has passed; logins that only touch do not overlap. Logins are
    cut at midnight (UTC), so each day of an account is counted on its own.
    """
    logins = events.filter((F.col("event_type") == "login") & F.col("duration_sec").between(1, LONGEST_SEC))
    start = F.unix_micros("event_ts")
    spans = logins.select("student_id", start.alias("start"), (start + F.col("duration_sec").cast("long") * SECOND).alias("end"))
    days = F.sequence(F.floor(F.col("start") / DAY), F.floor((F.col("end") - 1) / DAY))
    parts = spans.select("*", F.explode(days).alias("day"))
    opened = F.struct(F.greatest("start", F.col("day") * DAY).alias("at"), F.lit(1).alias("change"))
    closed = F.struct(F.least("end", (F.col("day") + 1) * DAY).alias("at"), F.lit(-1).alias("change"))
    changes = parts.select("student_id", "day", F.explode(F.array(opened, closed)).alias("c")).groupBy("student_id", "day", "c.at").agg(F.sum("c.change").alias("change"))
    day = Window.partitionBy("student_id", "day").orderBy("at")
    levels = changes.select("student_id", F.sum("change").over(day).alias("open"), (F.lead("at").over(day) - F.col("at")).alias("length"))
    found = levels.groupBy("student_id").agg(
        F.max("open").cast("int").alias("peak_sessions"),
        (F.sum(F.when(F.col("open") >= 1, F.col("length"))) / MINUTE).alias("open_min"),
        (F.sum(F.when(F.col("open") >= 2, F.col("length"))) / MINUTE).alias("overlap_min"),
    )
    return found.filter("peak_sessions >= 2").withColumn("overlap_share", F.col("overlap_min") / F.col("open_min"))
