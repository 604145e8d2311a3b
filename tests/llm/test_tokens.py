"""Encoding, counting and token files against the tokenizer libraries on whole texts."""

import json
import random
import zlib

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from edupulse.llm import piece_codec, token_counts, token_files
from edupulse.llm.batches import tokenizer_file

ALPHABET = ["a", "e", "t", "h", "o", "the", "tion", " ", "  ", "\n", "\t", "5", "é", "漢", "🙂", "▁", ".", ",", "<s>", "'s", "\x1c", "<|endoftext|>"]


@pytest.fixture(scope="module")
def pieces():
    return tokenizer_file("piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library(pieces):
    return sentencepiece.SentencePieceProcessor(model_proto=pieces)


def _texts(n, longest):
    rng = random.Random(3)
    return ["".join(rng.choices(ALPHABET, k=rng.randint(0, longest))) for _ in range(n)]


def test_backtracking_gives_the_library_ids(pieces, library):
    encoder = piece_codec.PieceEncoder(pieces)
    for text in [*_texts(3000, 30), " " * 100, "a" * 3000, "the " * 500]:
        assert encoder.encode(text).tolist() == library.encode(text), repr(text[:80])


def test_encoding_and_decoding_documents(odd_documents, no_documents, pieces, library):
    got = piece_codec.decode_pieces(piece_codec.encode_pieces(odd_documents, pieces), pieces).collect()
    want = [(r.doc_id, library.encode(r.text or "") + [library.eos_id()]) for r in odd_documents.collect()]
    assert [(r.doc_id, r.ids) for r in got] == want
    assert [r.text for r in got] == [library.decode(ids) for _, ids in want]
    assert piece_codec.encode_pieces(no_documents, pieces).count() == 0


def test_counts_of_spliced_chunks_equal_whole_counts(pieces, library):
    counter = token_counts.ChunkedCounter(pieces, chunk_chars=60, overlap_chars=8)
    for text in [*_texts(400, 300), "a" * 2000, " " * 2000, "漢" * 500, "🙂 5" * 300, "th" * 900]:
        assert counter.count_long(text) == len(library.encode(text)), repr(text[:80])


def test_counting_documents(odd_documents, no_documents, pieces, library):
    got = token_counts.count_tokens(odd_documents, pieces, limit=10, chunk_chars=1000, overlap_chars=50).collect()
    want = []
    for r in odd_documents.collect():
        text = r.text or ""
        n = len(library.encode(text))
        want.append((r.doc_id, len(text.encode()), n, n > 10))
    assert [tuple(r) for r in got] == want
    assert token_counts.count_tokens(no_documents, pieces).count() == 0


def test_merged_ids_are_those_of_the_library():
    definition = tokenizer_file("byte_bpe_50k.json")
    whole = Tokenizer.from_str(definition.decode())
    encoder = token_files.TextTokenizer(definition)
    rng = random.Random(8)
    texts = [*_texts(3000, 25), *("".join(rng.choices("abeinst", k=30)) for _ in range(3000))]
    texts += [c * n for c in "a=- \n" for n in (2, 3, 5, 17, 64, 1_000_000)]
    texts += [f"a{c}b {c}1{c}. {c}" for c in map(chr, range(0x20000)) if not "\ud800" <= c <= "\udfff"]
    got = [np.frombuffer(b, "<u4").tolist() for b in encoder.encode(texts)]
    assert got == [e.ids for e in whole.encode_batch(texts, add_special_tokens=False)]


def test_other_tokenizers_are_left_to_their_library():
    rules = json.loads(tokenizer_file("byte_bpe_50k.json"))
    rules["model"]["merges"] = rules["model"]["merges"][::-1]  # no longer in the order of ids
    definition = json.dumps(rules).encode()
    encoder, whole = token_files.TextTokenizer(definition), Tokenizer.from_str(definition.decode())
    assert encoder.merges is None
    assert np.frombuffer(encoder.encode(["the nation there"])[0], "<u4").tolist() == whole.encode("the nation there").ids


def test_packed_ids_come_back_from_any_place():
    rng = np.random.default_rng(0)
    for n in (0, 1, 255, 256, 257, 5000):
        for high in (1, 2, 50_000, 2**32 - 1):
            ids = rng.integers(0, high, n, dtype=np.uint32)
            ids[::97] = high - 1  # outliers
            segment = token_files.pack(ids)
            assert np.array_equal(token_files.unpack(segment, 0, n), ids)
            assert np.array_equal(token_files.unpack(segment, n // 3, n // 2), ids[n // 3 : n // 2])


def test_documents_that_share_an_id_keep_one_order(spark, scratch_dir):
    rows = [(1, f"text {i}") for i in range(40)]
    found = []
    for name, tasks in (("a", 3), ("b", 5)):
        docs = spark.createDataFrame(random.Random(tasks).sample(rows, 40), "doc_id long, text string").repartition(tasks)
        token_files.write_token_files(docs, f"{scratch_dir}/{name}", tokenizer_file("byte_bpe_50k.json"), end_id=0)
        found.append([tuple(r) for r in token_files.read_token_files(spark, f"{scratch_dir}/{name}").orderBy("start").collect()])
    assert found[0] == found[1] and len(found[0]) == 40


def test_token_files_give_back_documents_in_order(spark, odd_documents, no_documents, scratch_dir, monkeypatch):
    monkeypatch.setattr(token_files, "SEGMENT_IDS", 1000)
    definition = tokenizer_file("byte_bpe_50k.json")
    whole = Tokenizer.from_str(definition.decode())
    token_files.write_token_files(odd_documents, f"{scratch_dir}/files", definition, end_id=0)
    got = token_files.read_token_files(spark, f"{scratch_dir}/files").withColumn("sum", F.crc32("ids")).orderBy("start").collect()
    rows = sorted(odd_documents.collect(), key=lambda r: -1 if r.doc_id is None else r.doc_id)
    assert [r.doc_id for r in got] == [r.doc_id for r in rows]
    start, sums = 0, {}
    for r in rows:
        ids = np.array(whole.encode(r.text or "", add_special_tokens=False).ids + [0], "<u4")
        sums.setdefault(r.doc_id, set()).add((len(ids), zlib.crc32(ids.tobytes())))
    for r in got:
        assert r.start == start and (r.n_tokens, r.sum) in sums[r.doc_id]
        start += r.n_tokens
    token_files.write_token_files(no_documents, f"{scratch_dir}/none", definition, end_id=0)
    assert token_files.read_token_files(spark, f"{scratch_dir}/none").count() == 0
