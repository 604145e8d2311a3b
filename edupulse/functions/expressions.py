"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation. Rounding follows two rules: ``round_even`` (half to even,
as NumPy does) for values computed from doubles, and ``round_ratio_half_up``
(half away from zero, as SQL ``ROUND`` on numerics does) for exact ratios of
integers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from edupulse.schemas import RISK_LABELS


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_even(c: str | Column, digits: int) -> Column:
    """Round half to even at ``digits`` places: ``rint(x * 10^d) / 10^d``."""
    scale = float(10 ** digits)
    return F.rint(col(c) * F.lit(scale)) / F.lit(scale)


def round_ratio_half_up(num: str | Column, den: str | Column, digits: int) -> Column:
    """Exact ``num / den`` of integers rounded half away from zero; null when den is 0.

    Works in integer arithmetic, so no double rounding can move a tie.
    """
    n, d = col(num).cast("long"), col(den).cast("long")
    scale = 10 ** digits
    a = F.abs(n) * F.lit(2 * scale) + d
    two_d = F.lit(2) * d
    # a - (a mod 2d) is an exact multiple of 2d, so the division below is exact.
    q = F.try_divide(a - F.pmod(a, two_d), two_d).cast("long")
    signed = F.when(n < 0, -q).otherwise(q)
    return F.when(d == 0, F.lit(None).cast("double")).otherwise(signed.cast("double") / F.lit(float(scale)))


def clip(c: str | Column, lo: float | None, hi: float | None) -> Column:
    """Limit to [lo, hi]; a null stays null."""
    x = col(c)
    out = x
    if lo is not None:
        out = F.greatest(out, F.lit(lo))
    if hi is not None:
        out = F.least(out, F.lit(hi))
    return F.when(x.isNull(), F.lit(None)).otherwise(out)


def nan_to_null(c: str | Column) -> Column:
    x = col(c)
    return F.when(F.isnan(x), F.lit(None).cast("double")).otherwise(x)


def utc_date(ts: str | Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col(ts)) / F.lit(86_400_000_000)).cast("int"))


def monday_of(d: str | Column) -> Column:
    """Monday on or before a date (ISO weeks start on Monday)."""
    x = col(d)
    return F.date_sub(x, F.pmod(F.dayofweek(x) + F.lit(5), F.lit(7)))


def week_start(ts: str | Column) -> Column:
    """Monday (UTC) of the week holding the instant ``ts``."""
    return monday_of(utc_date(ts))


def norm(c: str | Column) -> Column:
    """Trimmed, lower-case text for lenient comparisons."""
    return F.lower(F.trim(col(c)))


def is_dropped_out(status: str | Column) -> Column:
    """True when a status reads ``dropped_out`` ignoring case and spaces; false for null."""
    return F.coalesce(norm(status) == F.lit("dropped_out"), F.lit(False))


def risk_label(p: str | Column, threshold: float = 0.5) -> Column:
    """Four risk levels at decision threshold ``t``; a null probability stays null.

    low below 0.4t, medium below t, high below t + (1 - t) / 2, else critical.
    """
    x = col(p).cast("double")
    t = float(threshold)
    low, med, high, crit = RISK_LABELS
    return (
        F.when(x.isNull(), F.lit(None).cast("string"))
        .when(x < F.lit(0.4 * t), F.lit(low))
        .when(x < F.lit(t), F.lit(med))
        .when(x < F.lit(t + (1.0 - t) / 2.0), F.lit(high))
        .otherwise(F.lit(crit))
    )


def engagement_score(
    logins: str | Column = "login_count",
    minutes: str | Column = "total_time_min",
    pass_rate: str | Column = "quiz_pass_rate",
) -> Column:
    """0-100 engagement from logins (30), minutes (30) and quiz pass rate (40).

    Each part is clipped to its range; a null part adds 0 and the weights are
    not rescaled. Rounded half to even to one place.
    """
    a = F.coalesce(F.lit(30.0) * F.least(F.greatest(col(logins).cast("double"), F.lit(0.0)), F.lit(15.0)) / F.lit(15.0), F.lit(0.0))
    b = F.coalesce(F.lit(30.0) * F.least(F.greatest(col(minutes).cast("double"), F.lit(0.0)), F.lit(300.0)) / F.lit(300.0), F.lit(0.0))
    c = F.coalesce(F.lit(40.0) * F.least(F.greatest(col(pass_rate).cast("double"), F.lit(0.0)), F.lit(1.0)), F.lit(0.0))
    total = F.least(F.greatest(a + b + c, F.lit(0.0)), F.lit(100.0))
    return round_even(total, 1)


def age_group(age: str | Column) -> Column:
    """Right-closed age bins (0,21], (21,25], (25,30], (30,99]; null outside."""
    a = col(age)
    return (
        F.when(a.isNull() | (a <= 0) | (a > 99), F.lit(None).cast("string"))
        .when(a <= 21, F.lit("≤21"))
        .when(a <= 25, F.lit("22-25"))
        .when(a <= 30, F.lit("26-30"))
        .otherwise(F.lit("30+"))
    )


def gender_code(gender: str | Column) -> Column:
    """M 0, F 1, Other 2, anything else -1 (trimmed, case-insensitive)."""
    g = norm(gender)
    return (
        F.when(g == "m", 0).when(g == "f", 1).when(g == "other", 2).otherwise(-1).cast("int")
    )


def iso_week_label(d: str | Column) -> Column:
    """ISO week-year and week of a date as ``YYYY-Www``."""
    x = col(d)
    return F.format_string("%04d-W%02d", F.extract(F.lit("YEAROFWEEK"), x), F.weekofyear(x))
