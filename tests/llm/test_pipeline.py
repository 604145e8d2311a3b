"""The corpus pipeline from documents to token ids, on documents made up for this test."""

import random
from pathlib import Path

import pytest
import sentencepiece

import corpus_pipeline
from edupulse.llm.batches import tokenizer_file


def _corpus(spark, folder):
    rng = random.Random(4)
    docs, labels = [], []
    for i in range(240):
        words = ["".join(rng.choices(["la", "ri", "to", "men", "sa"], k=rng.randint(1, 4))) for _ in range(rng.randint(20, 80))]
        good = i % 4 != 3
        docs.append((i, " ".join(words) if good else " ".join(w.upper() + "!!" for w in words), "en", f"s{i % 3}", 0))
        labels.append((i, int(good)))
    docs += [(500, docs[0][1].replace(" ", "  "), "en", "s0", 0), (501, docs[1][1].title().swapcase().lower(), "en", "s1", 0), (502, None, None, None, None)]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").selectExpr("*", "1 AS passes").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")


def test_stages_follow_each_other(spark, scratch_dir):
    _corpus(spark, scratch_dir)
    docs = spark.read.parquet(f"{scratch_dir}/documents.parquet")
    kept = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, scratch_dir).write.parquet(f"{scratch_dir}/after {name}")
        after = spark.read.parquet(f"{scratch_dir}/after {name}")
        assert after.columns == docs.columns
        docs = after
        kept.append({r.doc_id for r in docs.collect()})
    assert all(i in kept[0] for i in range(240) if i % 4 != 3) and not any(i in kept[0] for i in range(3, 240, 4))
    assert 0 in kept[1] and 500 not in kept[1]
    assert 1 in kept[2] and 501 not in kept[2]
    assert kept[3] <= kept[2]
    assert all(r.n_chars == len(r.text) for r in docs.collect())


def test_documents_without_an_id_of_their_own_stay(spark, scratch_dir):
    rows = [(None, "a tale of seven grey ships"), (None, "how bread is made at home"), (7, "the long road to the north"), (7, "what owls do by night"), (8, "what  owls do by night"), (7, "what owls do by night")]
    docs = spark.createDataFrame([(*r, "s") for r in rows], "doc_id long, text string, source string")
    for stage in (corpus_pipeline.drop_copies, corpus_pipeline.drop_near_copies, corpus_pipeline.mix):
        docs = spark.createDataFrame(stage(spark, docs, scratch_dir).collect(), docs.schema)
        assert sorted(r.text for r in docs.collect()) == sorted(text for _, text in rows[:4])


def test_the_result_decodes_to_documents(spark, scratch_dir):
    _corpus(spark, scratch_dir)
    library = sentencepiece.SentencePieceProcessor(model_proto=tokenizer_file(corpus_pipeline.PIECE_MODEL))
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{scratch_dir}/documents.parquet").collect()}
    found = corpus_pipeline.run(spark, scratch_dir).collect()
    assert found and all(library.decode(r.ids) in texts[r.doc_id] for r in found)


def test_a_run_that_broke_off_goes_on_after_its_last_stage(spark, scratch_dir, monkeypatch):
    _corpus(spark, scratch_dir)
    place, stages = f"{scratch_dir}/results", corpus_pipeline.STAGES
    calls = []

    def noted(name, stage, fails=False):
        def step(*args):
            calls.append(name)
            if fails:
                raise RuntimeError("lost")
            return stage(*args)

        return name, step

    monkeypatch.setattr(corpus_pipeline, "STAGES", [noted(*s, fails=i == 2) for i, s in enumerate(stages)])
    with pytest.raises(RuntimeError, match="lost"):
        corpus_pipeline.run(spark, scratch_dir, place)
    assert [p.name for p in Path(place).iterdir()] == ["1-0"]
    Path(f"{place}/2-0").mkdir()  # as if the third result had been begun
    monkeypatch.setattr(corpus_pipeline, "STAGES", [noted(*s) for s in stages])
    resumed = corpus_pipeline.run(spark, scratch_dir, place)
    names = [name for name, _ in stages]
    assert calls == names[:3] + names[2:]
    assert sorted(p.name for p in Path(place).iterdir()) == ["1-0", "2-0", "4-0"]
    whole = corpus_pipeline.run(spark, scratch_dir)
    assert sorted(map(str, resumed.collect())) == sorted(map(str, whole.collect()))


def test_no_documents(spark, scratch_dir):
    _corpus(spark, scratch_dir)
    for table in ("documents", "labels"):
        spark.read.parquet(f"{scratch_dir}/{table}.parquet").limit(0).write.parquet(f"{scratch_dir}/none/{table}.parquet")
    assert corpus_pipeline.run(spark, f"{scratch_dir}/none").count() == 0
