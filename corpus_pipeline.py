"""From raw documents to training tokens: filter, deduplicate, mix and encode a corpus.

Each stage takes the session, the documents that its predecessor kept and the
folder of the other tables. Documents are known by a hash of doc_id and text,
so those without a doc_id, or with one that other texts share, take part like
any other; rows that repeat both count once.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import count
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edupulse.llm import exact_dedup, mixing, piece_codec, quality, simhash
from edupulse.llm.batches import corpus_table, shared_folder, tokenizer_file
from edupulse.llm.jobs import PIECE_MODEL, held_out
from edupulse.sources.tables import table_exists

KEY, SECOND_HASH = "_document_key", "_second_hash"


def with_key(docs: DataFrame) -> DataFrame:
    """Documents with a key of their own."""
    return docs.withColumn(KEY, F.xxhash64("doc_id", "text"))


def by_key(docs: DataFrame) -> DataFrame:
    """What operators need of keyed documents, with the key as doc_id."""
    return docs.select(F.col(KEY).alias("doc_id"), "text", "source")


def first_of_groups(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """The keyed document with the smallest doc_id of every group; ``groups`` has the key and group of each."""
    order = F.struct(F.col("doc_id").isNull(), "doc_id", KEY)
    staying = docs.select(KEY, "doc_id").join(groups, KEY).groupBy("group").agg(F.min_by(KEY, order).alias(KEY))
    once = [KEY, SECOND_HASH]  # different documents may share the key by chance
    return docs.join(staying, KEY, "left_semi").withColumn(SECOND_HASH, F.hash("doc_id", "text")).dropDuplicates(once).drop(*once)


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    model = quality.fit_quality(docs, corpus_table(spark, folder, "labels").filter(~held_out()))
    return docs.filter(model.score("text") >= 0.5)


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of every group with equal text."""
    keyed = with_key(docs)
    found = exact_dedup.exact_duplicates(by_key(keyed))
    return first_of_groups(keyed, found.select(F.col("doc_id").alias(KEY), F.col("keep_id").alias("group"))).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of every group with nearly the same fingerprint."""
    keyed = with_key(docs)
    found = simhash.near_duplicates(by_key(keyed), shingle_words=3, max_bits=3)
    return first_of_groups(keyed, found.select(F.col("doc_id").alias(KEY), F.col("component_id").alias("group"))).select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of sources takes them, cut where it takes only a part."""
    keyed = with_key(docs)
    taken = mixing.mix_sources(by_key(keyed), mixing.source_weights(docs)).filter("taken > 0").dropDuplicates(["doc_id"]).alias("t")
    texts = F.explode(mixing.taken_texts(F.col("d.text"), F.col("t.passes"), F.col("t.runs"))).alias("text")
    columns = [texts if c == "text" else F.col(f"d.`{c}`") for c in docs.columns]
    mixed = keyed.alias("d").join(taken, F.col(f"d.{KEY}") == F.col("t.doc_id")).select(columns)
    if "n_chars" in docs.columns:
        mixed = mixed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return mixed


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every text, each ending with the end id."""
    return piece_codec.encode_pieces(docs, tokenizer_file(PIECE_MODEL))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality classifier", keep_good),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("source mix", mix),
    ("encoding", encode),
]


def remove_result(spark: SparkSession, path: str) -> None:
    """Delete a stage's result that this run has written."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(place, True)


def stage_result(spark: SparkSession, place: str, number: int) -> tuple[str, bool]:
    """Where a stage's result is or will be, and whether it is complete; what broke off is left aside."""
    for attempt in count():
        path = f"{place}/{number}-{attempt}"
        complete = table_exists(spark, f"{path}/_SUCCESS")
        if complete or not table_exists(spark, path):
            return path, complete


def run(spark: SparkSession, folder: str, place: str | None = None) -> DataFrame:
    """Apply all stages to the documents of ``folder``; each result is written and read again for the next.

    A result is deleted once the next one is written, so that the last remains.
    Results go to ``place``, by default a new folder inside the shared one. A run that
    broke off goes on after its last complete stage when it is started again
    with the same ``place`` and tables; it leaves what the first run wrote.
    """
    place = place or f"{shared_folder(spark)}/corpus-{uuid4()}"
    docs, before = corpus_table(spark, folder, "documents"), None
    results = [stage_result(spark, place, number) for number in range(len(STAGES))]
    done = max((number for number, (_, complete) in enumerate(results) if complete), default=-1)
    if done >= 0:
        docs = spark.read.parquet(results[done][0])
    for (_, stage), (path, _) in list(zip(STAGES, results, strict=True))[done + 1 :]:
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
        if before:
            remove_result(spark, before)
        before = path
    return docs
