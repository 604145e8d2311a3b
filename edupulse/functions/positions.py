"""Global positions and running totals without a single-task window.

A window with ``orderBy`` and no ``partitionBy`` moves every row into one
task. These helpers range-partition the rows on the ordering keys instead,
number or sum rows inside each range, and add per-range offsets taken from a
table with one row per range (as many rows as shuffle partitions, so its
size is bounded and it is broadcast).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from edupulse.session import cut_lineage

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row number in its low 33 bits


def _num_ranges(df: DataFrame, num_ranges: int | None) -> int:
    if num_ranges:
        return num_ranges
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def with_position(
    df: DataFrame,
    order_by: list[str | Column],
    name: str = "position",
    num_ranges: int | None = None,
) -> DataFrame:
    """Add the 0-based position of each row in the total order ``order_by``.

    ``order_by`` must break every tie, or positions of tied rows are arbitrary.
    """
    n = _num_ranges(df, num_ranges)
    ranged = df.repartitionByRange(n, *order_by).sortWithinPartitions(*order_by)
    tagged = ranged.withColumn("_mid", F.monotonically_increasing_id())
    tagged = tagged.withColumn("_pid", F.shiftright("_mid", _LOCAL_BITS)).withColumn(
        "_local", F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    )
    tagged = cut_lineage(tagged)
    sizes = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.withColumn(
        "_off",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).select("_pid", "_off")
    out = tagged.join(F.broadcast(offsets), "_pid", "left")
    return out.withColumn(name, (F.coalesce(F.col("_off"), F.lit(0)) + F.col("_local")).cast("long")).drop(
        "_mid", "_pid", "_local", "_off"
    )


def with_running_totals(
    df: DataFrame,
    order_by: list[str | Column],
    sums: list[str],
    group_by: list[str] | None = None,
    suffix: str = "_cum",
    num_ranges: int | None = None,
) -> DataFrame:
    """Add inclusive running sums of ``sums`` in the order ``order_by``, per group.

    Rows are range-partitioned on ``group_by + order_by``; sums inside each
    range come from a window over that range only, and each range adds the
    totals of the earlier ranges of the same group.
    """
    group_by = list(group_by or [])
    n = _num_ranges(df, num_ranges)
    keys = [F.col(g) for g in group_by] + [F.col(o) if isinstance(o, str) else o for o in order_by]
    ranged = df.repartitionByRange(n, *keys).withColumn("_pid", F.spark_partition_id())
    ranged = cut_lineage(ranged)
    local_w = Window.partitionBy("_pid", *group_by).orderBy(*order_by).rowsBetween(Window.unboundedPreceding, 0)
    local = ranged
    for c in sums:
        local = local.withColumn(f"_loc_{c}", F.sum(c).over(local_w))
    part_tot = ranged.groupBy("_pid", *group_by).agg(*[F.sum(c).alias(f"_tot_{c}") for c in sums])
    prev_w = Window.partitionBy(*group_by).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = part_tot.select(
        "_pid", *group_by, *[F.coalesce(F.sum(f"_tot_{c}").over(prev_w), F.lit(0)).alias(f"_off_{c}") for c in sums]
    )
    out = local.join(offsets, ["_pid", *group_by], "left")  # a row per range and group: no fixed bound
    for c in sums:
        out = out.withColumn(f"{c}{suffix}", F.col(f"_loc_{c}") + F.coalesce(F.col(f"_off_{c}"), F.lit(0)))
    drop = ["_pid"] + [f"_loc_{c}" for c in sums] + [f"_off_{c}" for c in sums]
    return out.drop(*drop)
