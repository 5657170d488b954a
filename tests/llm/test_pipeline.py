"""The whole corpus pipeline on a few made-up documents."""

import os

import numpy as np
import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, n_words string, removed_lines string, _id string, found string"


def prose(seed, words):
    drawn = np.random.default_rng(seed).integers(0, 4000, words)
    return ". ".join(" ".join(f"w{n}" for n in drawn[i:i + 10]) for i in range(0, words, 10)) + "."


def write(spark, folder, texts):
    rows = [(i, t, "en", "x", len(t or ""), "a", "b", "c", "d") for i, t in texts]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int("vile" in (t or ""))) for i, t in texts if i is not None and i >= 100]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([("t", prose(900, 40))], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")


def test_sequences_hold_the_texts_that_stay(spark, workdir):
    texts = [(i, prose(i, 60) + (" You vile beast." if i % 4 == 0 else "")) for i in range(100, 300)]
    texts += [(1, prose(1, 5000)), (2, prose(101, 60) + " And more."), (3, prose(3, 100) + " " + prose(900, 40)), (4, None), (5, "")]
    write(spark, workdir, texts)
    rows = corpus_pipeline.run(spark, workdir).collect()
    kept = {r["doc_id"] for r in rows}
    assert 1 in kept and 3 not in kept and len(kept & {2, 101}) == 1 and not any(i % 4 == 0 for i in kept if i >= 100)
    sequences = {}
    for row in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        ids = np.frombuffer(row["ids"], "<u4")
        own = sequences.setdefault(row["sequence_id"], [])
        assert len(ids) == row["length"] and len(own) == row["offset"]
        own.extend(ids.tolist())
    assert max(map(len, sequences.values())) <= 2048
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    long = b"".join(r["ids"] for r in sorted(rows, key=lambda r: r["piece"]) if r["doc_id"] == 1)
    assert np.frombuffer(long, "<u4").tolist() == [*tokenizer.encode(prose(1, 5000), add_special_tokens=False).ids, 0]


def test_no_documents_give_no_sequences(spark, workdir):
    write(spark, workdir, [])
    assert corpus_pipeline.run(spark, workdir).count() == 0


def test_other_columns_keep_their_values(spark, workdir):
    write(spark, workdir, [(1, prose(5, 60)), (2, prose(6, 60) + "\n" + prose(5, 60))])
    docs = spark.read.parquet(f"{workdir}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:4]:
        found = stage(spark, docs, workdir)
        assert found.columns == docs.columns, name
        assert {(r["n_words"], r["removed_lines"], r["_id"], r["found"]) for r in found.collect()} == {("a", "b", "c", "d")}, name
