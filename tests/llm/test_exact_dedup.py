"""Exact duplicates against grouping by the normalised text itself."""

import hashlib
import re
from collections import defaultdict

from edupulse.llm import exact_dedup as ed


def test_groups_equal_those_of_whole_texts(odd_documents):
    rows = odd_documents.select("doc_id", "text").collect()
    groups = defaultdict(list)
    for r in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", r.text or "")].append(r.doc_id)
    want = []
    for text, ids in groups.items():
        keep = min((i for i in ids if i is not None), default=None)
        digest = hashlib.sha256(text.encode()).hexdigest()
        want += [(i, keep, len(ids), keep is None or i == keep, digest) for i in ids]
    got = [tuple(r) for r in ed.exact_duplicates(odd_documents).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_no_documents(no_documents):
    assert ed.exact_duplicates(no_documents).count() == 0


def test_chunks_put_together_give_the_text_and_depend_on_it_alone():
    texts = [b"", b"x", bytes(range(256)) * 900, b"a" * 200_000, b"some words " * 3000]
    together = ed.chunk_texts(texts)
    assert [b"".join(c) for c in together] == texts
    assert together == [ed.chunk_texts([t])[0] for t in texts]
    assert all(len(c) <= ed.LONGEST for chunks in together for c in chunks)


def test_chunks_that_share_a_key_are_keyed_anew(spark):
    texts = ["one", "two", "three", "four", "five", "six"]
    clash = next(
        [a, b] for a in texts for b in texts if a != b and ed._key(a.encode(), 0, 1)[0] % 2 == ed._key(b.encode(), 0, 1)[0] % 2
    )
    many = [*clash, *map(str, range(40))]
    docs = spark.createDataFrame(list(enumerate(many)), "doc_id long, text string")
    seed = ed.unambiguous_seed(docs, key_bytes=2)
    keys = [ed._key(t.encode(), seed, 2) for t in many]
    assert len(set(keys)) == len(many)
    assert ed.exact_duplicates(docs, key_bytes=2).filter("group_size > 1").count() == 0
