"""Small helpers shared by the corpus operators: table access and bounded Arrow batches."""

from __future__ import annotations

import os
import tempfile
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from edupulse.session import ensure_checkpoint_dir

SLICE_BYTES = 4 << 20  # text handled at once inside a task


def shared_folder(spark: SparkSession) -> str:
    """The checkpoint folder that all executors share; a session on one machine without one gets a temporary folder."""
    folder = ensure_checkpoint_dir(spark)
    if not folder and spark.sparkContext.master.startswith("local["):
        folder = ensure_checkpoint_dir(spark, tempfile.mkdtemp(prefix="corpus-"))
    if not folder:
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    return folder.rstrip("/")


def corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table of ``folder``, read through Spark so any file system works."""
    shared_folder(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """The bytes of a tokenizer file in ``folder`` (default: the TOKENIZER_DIR variable).

    Read once where the job is built and sent with the tasks, so executors
    need no local copy; the files are a few hundred kilobytes to two megabytes.
    """
    return (Path(folder or os.environ["TOKENIZER_DIR"]) / name).read_bytes()


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Cut Arrow batches so that each slice holds about ``SLICE_BYTES`` of text.

    Yields the slice and its texts with null read as empty. A single text
    longer than the bound forms a slice of its own.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_pylist()
        start = held = 0
        for i, size in enumerate([*sizes, SLICE_BYTES]):
            if i > start and (held + size > SLICE_BYTES or i == len(sizes)):
                part = batch.slice(start, i - start)
                yield part, [text or "" for text in part.column(column).to_pylist()]
                start, held = i, 0
            held += size
