"""Merkle roots and proofs against a plain version that holds all leaves in lists."""

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from edupulse.llm import merkle

FIELDS = ["doc_id", "source", "text"]


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_leaf(*values):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def plain_tree(hashes, fanout):
    """The root of the hashes and the siblings of each, lowest level first."""
    proofs = [[] for _ in hashes]
    below = [[i] for i in range(len(hashes))]
    while len(hashes) > 1:
        runs = range(0, len(hashes), fanout)
        for start in runs:
            run = hashes[start : start + fanout]
            for place in range(len(run)):
                for leaf in below[start + place]:
                    proofs[leaf].append(("".join(run[:place]), "".join(run[place + 1 :])))
        below = [sum(below[s : s + fanout], []) for s in runs]
        hashes = [digest(*hashes[s : s + fanout]) for s in runs]
    return hashes[0], proofs


def plain_manifest(rows, fanout):
    groups = defaultdict(list)
    for doc_id, source, text in rows:
        groups[source].append((doc_id is not None, doc_id or 0, plain_leaf(doc_id, source, text), doc_id))
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: plain_tree([leaf for _, _, leaf, _ in sorted(groups[s], key=lambda r: r[:3])], fanout) for s in names}
    root, above = plain_tree([trees[s][0] for s in names], fanout)
    found = []
    for s, upper in zip(names, above, strict=True):
        for (_, _, leaf, doc_id), proof in zip(sorted(groups[s], key=lambda r: r[:3]), trees[s][1], strict=True):
            found.append((doc_id, leaf, trees[s][0], root, [*proof, *upper]))
    return sorted(found, key=str)


def manifest(docs, **options):
    got = merkle.merkle_proofs(docs, merkle.leaf_hash(*FIELDS), **options).collect()
    return sorted(((r.doc_id, r.leaf, r.subroot, r.root, [tuple(p) for p in r.proof]) for r in got), key=str)


@pytest.mark.parametrize("fanout,block_levels", [(16, 3), (2, 1), (3, 2)])
def test_manifest_of_odd_documents(spark, odd_documents, fanout, block_levels):
    rows = [tuple(r) for r in odd_documents.select(FIELDS).collect()]
    assert manifest(odd_documents, fanout=fanout, block_levels=block_levels) == plain_manifest(rows, fanout)


def test_trees_of_many_blocks(spark):
    sources = ["b"] * 150 + ["a"] * 17 + ["é", None] + ["c"] * 16
    rows = [(i * 7 % 1000, s, f"text {i % 50}") for i, s in enumerate(sources)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    assert manifest(docs, fanout=4, block_levels=1) == plain_manifest(rows, 4)
    assert manifest(docs) == plain_manifest(rows, 16)


def test_a_changed_text_is_found(spark):
    docs = spark.createDataFrame([(i, "s", f"Text {i}") for i in range(40)], "doc_id long, source string, text string")
    now = merkle.leaf_hash("doc_id", "source", F.when(F.col("doc_id") == 7, F.lit("other")).otherwise(F.col("text")))
    proven = merkle.merkle_proofs(docs, merkle.leaf_hash(*FIELDS), keep=["doc_id", now.alias("now")])
    wrong = proven.filter(merkle.folded_root("now", "proof") != F.col("root")).select("doc_id").collect()
    assert [r.doc_id for r in wrong] == [7]


def test_no_documents(no_documents):
    assert manifest(no_documents) == []
