"""Mixing document sources to target weights, by Sainte-Laguë apportionment of equal blocks.

The mix is a number of blocks of equal word count. Blocks go to the sources by
highest quotient (target / 1, target / 3, target / 5, ...), and a source's
blocks go to its shards in the same way, which gives every shard a whole
number of blocks. A shard's documents are laid end to end in a seeded order;
its quota is taken as full passes over the shard plus one run of blocks from
a seeded starting point, so nearly all documents are taken whole. Everything
is arithmetic on word positions: no block is ever a row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from edupulse.session import cut_lineage

WORD = r"[^\x20\x09-\x0D]+"
SHARD_ROWS = 5000  # documents per shard, on average


def source_weights(docs: DataFrame, cycle: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """One row per source, weighted by the cycle in code-point order, the null source last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1  # one row per source
    weights = F.array(*map(F.lit, cycle))
    return docs.select("source").distinct().select("source", F.get(weights, place % len(cycle)).cast("double").alias("weight"))


def source_targets(sources: DataFrame, share: float, most: int) -> DataFrame:
    """Add the word target of each source.

    ``share`` of all words is dealt out by weight. A target stops at ``most``
    times its source's words and the excess goes to the others by weight: in
    order of how soon a source is full, the level per unit of weight rises
    until the first source that is not filled.
    """
    room = F.col("source_size") * most
    order = Window.orderBy(room / F.col("weight"), F.col("source"))  # one row per source
    filled = F.coalesce(F.sum(room).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    open_weight = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    everything = Window.partitionBy(F.lit(1))
    total = F.sum("source_size").over(everything) * share
    levels = sources.filter("weight > 0").withColumn("level", (total - filled) / open_weight)
    return levels.withColumn("target", F.least(room.cast("double"), F.col("weight") * F.max("level").over(everything))).drop("level")


def apportion(parties: DataFrame, group: list[str], party: str, weight: str, seats: Column) -> DataFrame:
    """Give ``seats`` of each group to its parties by highest quotients weight / (2 k - 1).

    Dividing by slightly too large and slightly too small a number of seats
    bounds each party's share from both sides; only the quotients in between,
    about two per party, are ranked. Adds the column quota.
    """
    whole = Window.partitionBy(*group) if group else Window.partitionBy(F.lit(1))
    slack = F.count(F.lit(1)).over(whole) / 2 + 1
    per_seat = F.when(F.sum(weight).over(whole) > 0, F.col(weight) / F.sum(weight).over(whole)).otherwise(0.0)
    bounded = parties.withColumn("_seats", seats).select(
        "*",
        F.floor(per_seat * F.greatest(F.col("_seats") - slack, F.lit(0.0)) + 0.5).alias("_sure"),
        F.floor(per_seat * (F.col("_seats") + slack) + 0.5).alias("_most"),
    )
    bounded = bounded.withColumn("_open", F.col("_seats") - F.sum("_sure").over(whole))
    between = F.when(F.col("_most") > F.col("_sure"), F.sequence(F.col("_sure") + 1, F.col("_most")))
    ranked = bounded.withColumn("_k", F.explode_outer(between)).withColumn("_quotient", F.col(weight) / (2 * F.col("_k") - 1))
    order = (Window.partitionBy(*group) if group else Window.partitionBy(F.lit(1))).orderBy(F.col("_quotient").desc_nulls_last(), party, "_k")
    won = F.col("_k").isNotNull() & (F.row_number().over(order) <= F.col("_open"))
    kept = [c for c in parties.columns if c not in (*group, party)]
    return (
        ranked.withColumn("_won", won.cast("long"))
        .groupBy(*group, party)
        .agg(*(F.first(c).alias(c) for c in kept), (F.first("_sure") + F.sum("_won")).alias("quota"))
    )


def _overlap(start: Column, end: Column, low: Column, high: Column) -> Column:
    return F.struct(F.greatest(start, low).alias("first"), F.least(end, high).alias("last"))


def mix_sources(docs: DataFrame, weights: DataFrame, share: float = 1.0, most: int = 3, block_words: int = 8, seed: int = 0) -> DataFrame:
    """How much of each document a mix of the sources takes.

    ``weights`` has one row per source (null allowed) and its weight; sources
    without a positive weight are left out of the mix. Returns one row per
    document of a weighted source: doc_id, source, size (words; 0 for a null
    text), source_size, target (words, of its source), taken (words, repeats
    counted, at most ``most`` times size), passes (how often the document is
    taken whole) and runs (word ranges taken once more, first to last, end
    exclusive). The same documents and seed give the same mix. Repeated rows
    are documents of their own; other columns are ignored whatever their names.
    """
    sizes = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"), F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")
    )
    sizes = cut_lineage(sizes.withColumn("place", F.xxhash64(F.lit(seed), "doc_id", "size")))
    counted = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("rows")).alias("c")
    weighted = counted.join(weights.alias("w"), F.col("c.source").eqNullSafe(F.col("w.source"))).select("c.*", "w.weight")
    targets = source_targets(weighted, share, most)
    all_blocks = F.round(F.sum("target").over(Window.partitionBy(F.lit(1))) / block_words)
    sources = cut_lineage(
        apportion(targets, [], "source", "target", all_blocks)
        .withColumn("shards", F.ceil(F.col("rows") / SHARD_ROWS))
        .select("source", "source_size", "target", "shards", F.col("quota").alias("source_blocks"))
    )
    dealt = sizes.alias("d").join(sources.alias("s"), F.col("d.source").eqNullSafe(F.col("s.source")))
    dealt = dealt.select("d.*", "s.source_size", "s.target", "s.source_blocks", F.pmod(F.col("d.place"), F.col("s.shards")).alias("shard"))
    shards = dealt.groupBy("source", "shard").agg(F.sum("size").alias("words"), F.first("source_blocks").alias("source_blocks"))
    shards = shards.withColumn("blocks", F.ceil(F.col("words") / block_words))
    room = F.sum("blocks").over(Window.partitionBy("source")) * most  # short last blocks never push a shard past its room
    quotas = apportion(shards, ["source"], "shard", "blocks", F.least(F.col("source_blocks"), room)).filter("blocks > 0")
    passes, extra = F.floor(F.col("quota") / F.col("blocks")), F.col("quota") % F.col("blocks")
    begin = F.pmod(F.xxhash64(F.lit(seed), "source", "shard"), F.col("blocks"))
    quotas = quotas.select(
        "source",
        "shard",
        passes.alias("passes"),
        (begin * block_words).alias("run_start"),
        ((begin + extra) * block_words).alias("run_end"),
        ((begin + extra - F.col("blocks")) * block_words).alias("wrapped_end"),
    ).alias("q")
    row = Window.partitionBy("source", "shard").orderBy("place", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    laid = dealt.withColumn("end", F.sum("size").over(row)).withColumn("start", F.col("end") - F.col("size")).alias("l")
    same_shard = F.col("l.source").eqNullSafe(F.col("q.source")) & (F.col("l.shard") == F.col("q.shard"))
    joined = laid.join(quotas, same_shard, "left")
    runs = F.array(
        _overlap(F.col("start"), F.col("end"), F.col("run_start"), F.col("run_end")), _overlap(F.col("start"), F.col("end"), F.lit(0).cast("long"), F.col("wrapped_end"))
    )
    inside = F.filter(runs, lambda r: r["first"] < r["last"])
    inside = F.transform(inside, lambda r: F.struct((r["first"] - F.col("start")).alias("first"), (r["last"] - F.col("start")).alias("last")))
    found = joined.select(
        "doc_id", F.col("l.source").alias("source"), "size", "source_size", "target", F.coalesce("passes", F.lit(0)).cast("long").alias("passes"), F.when(F.col("q.shard").isNull(), F.array().cast("array<struct<first:bigint,last:bigint>>")).otherwise(inside).alias("runs")
    )
    in_runs = F.aggregate("runs", F.lit(0).cast("long"), lambda sum_, r: sum_ + r["last"] - r["first"])
    return found.select("doc_id", "source", "size", "source_size", "target", (F.col("passes") * F.col("size") + in_runs).alias("taken"), "passes", "runs")


def taken_texts(text: Column, passes: Column, runs: Column) -> Column:
    """The texts a mix takes from one document: whole ones, then the word ranges, spacing kept."""
    words = F.split(F.regexp_replace(text, r"^[\x20\x09-\x0D]+", ""), r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])")
    cut = F.transform(runs, lambda r: F.array_join(F.slice(words, (r["first"] + 1).cast("int"), (r["last"] - r["first"]).cast("int")), ""))
    return F.concat(F.array_repeat(text, passes.cast("int")), cut)
