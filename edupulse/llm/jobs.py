"""Corpus jobs over a folder of tables; each takes a session and the folder and returns a DataFrame."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edupulse.llm import exact_dedup, lexical_search, line_dedup, merkle, mixing, nearest, passage_dedup, piece_codec, pii, quality, simhash, token_counts, token_files
from edupulse.llm.batches import corpus_table, shared_folder, tokenizer_file

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_TOKENIZER = "byte_bpe_50k.json"


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(corpus_table(spark, folder, "documents"), shingle_words=3, max_bits=3)


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a weighted mix of all sources takes."""
    docs = corpus_table(spark, folder, "documents")
    mixed = mixing.mix_sources(docs, mixing.source_weights(docs, cycle=(1, 2, 3)), share=1.0, most=3)
    return mixed.select("doc_id", "size", "source_size", "target", "taken")


def pages_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Text of every web page without the lines that its site repeats on many pages."""
    pages = corpus_table(spark, folder, "pages").select("page_id", line_dedup.host_of("url").alias("host"), line_dedup.html_lines("html").alias("lines"))
    return line_dedup.drop_site_boilerplate(pages).withColumn("text", F.array_join("lines", "\n")).drop("lines")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds e-mail and IP addresses, card and phone numbers.

    The counts and the digest are of pattern matches alone; spans also lists
    the mentions that repeat them in another form.
    """
    docs = corpus_table(spark, folder, "documents")
    found = pii.personal_data(docs, pii.fit_field(docs))
    counts = [F.regexp_count("pattern_spans", F.lit(f"{kind}:")).cast("long").alias(f"n_{kind}") for kind in pii.KINDS]
    return found.select("doc_id", *counts, F.sha2("pattern_spans", 256).alias("base_sha256"), "spans")


def held_out(doc_id: str = "doc_id"):
    """A third of the documents, by the checksum of their id, that quality models never learn from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document from a classifier trained on labelled ones."""
    docs = corpus_table(spark, folder, "documents")
    model = quality.fit_quality(docs, corpus_table(spark, folder, "labels").filter(~held_out()))
    scored = docs.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), model.score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_piece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document; digests of its ids and of the decoded text."""
    model = tokenizer_file(PIECE_MODEL)
    encoded = piece_codec.encode_pieces(corpus_table(spark, folder, "documents"), model)
    return piece_codec.decode_pieces(encoded, model).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files and read them back; place, size and checksum of each."""
    docs = corpus_table(spark, folder, "documents")
    path = f"{shared_folder(spark)}/token-files-{uuid4()}"
    token_files.write_token_files(docs, path, tokenizer_file(BYTE_TOKENIZER), end_id=0)
    return token_files.read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    return nearest.nearest_neighbours(corpus_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a 4,096-token context."""
    return token_counts.count_tokens(corpus_table(spark, folder, "documents"), tokenizer_file(PIECE_MODEL), limit=4096)


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays of every group with equal text."""
    return exact_dedup.exact_duplicates(corpus_table(spark, folder, "documents"))


def checked_manifest(docs: DataFrame) -> DataFrame:
    """Merkle root and proof of every document, and whether its received copy still leads to the root.

    ``docs`` are documents with a further column received_text: the text as it arrived elsewhere.
    """
    about = ["doc_id", "source", "lang", "n_chars"]
    received = merkle.leaf_hash(*about, "received_text").alias("received")
    proven = merkle.merkle_proofs(docs, merkle.leaf_hash(*about, "text"), keep=["doc_id", received])
    siblings = F.array_join(F.transform("proof", lambda run: F.concat(run["before"], run["after"])), "")
    return proven.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), merkle.folded_root("received", "proof").alias("folded_root")
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def documents_for_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty documents that share most with each benchmark item, to find leaked test questions."""
    return lexical_search.best_documents(corpus_table(spark, folder, "documents"), corpus_table(spark, folder, "benchmark"), k=20)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of every document once passages of earlier ones are removed."""
    left = passage_dedup.remove_repeats(corpus_table(spark, folder, "documents"), match=50)
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
