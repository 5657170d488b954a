"""Corpus operators on small rows with known answers and on odd rows.  All texts are made up."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pricelake.llm import (decontamination, embedding_join, jaccard_join, language_model, line_dedup, packing, quality,
                           repeats, toxicity)
from pricelake.llm.common import whole_groups

SCHEMA = "doc_id long, text string, score string, found string"


def prose(seed: int, words: int) -> str:
    """Sentences of ten invented words."""
    drawn = np.random.default_rng(seed).integers(0, 4000, words)
    return ". ".join(" ".join(f"w{n}" for n in drawn[i:i + 10]) for i in range(0, words, 10)) + "."


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, a near-copy, a repeated row, null, empty and blank texts, a null id and clashing columns."""
    text = prose(1, 300)
    rows = [(1, text), (2, text), (3, text.replace("w", "W", 3) + " more"), (4, prose(2, 300)), (4, prose(2, 300)),
            (5, None), (6, ""), (7, " \n "), (8, "short one"), (None, prose(3, 40)), (9, prose(4, 20_000))]
    return spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA)


def by_id(frame, *columns):
    return {r["doc_id"]: tuple(r[c] for c in columns) for r in frame.collect()}


def test_near_copies(docs):
    got = by_id(jaccard_join.near_copies(docs), "component_id", "n_links")
    assert {k: v[0] for k, v in got.items()} == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 6, 7: 7, 8: 8, 9: 9}
    assert got[1][1] == got[2][1] == got[3][1] == 2 and got[5][1] == got[8][1] == 0


def test_repeated_rows_count_as_copies(spark):
    rows = [(1, prose(1, 300)), (1, prose(1, 300)), (2, prose(1, 300) + " more")]
    got = jaccard_join.near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [(r["n_links"], r["component_id"]) for r in got] == [(2, 1)] * 3


def test_repeated_lines_and_passages(docs):
    lines = by_id(line_dedup.without_repeated_lines(docs), "text", "removed_lines")
    assert lines[1][1] == [] and lines[2] == ("", [0]) and lines[3][1] == [0] and lines[5][0] is None
    passages = by_id(repeats.without_repeats(docs), "text", "removed")
    assert passages[1][1] == [] and passages[2][0] == "" and passages[5][0] is None
    assert passages[2][1][0]["start"] == 0 and passages[2][1][0]["end"] == len(prose(1, 300))


def test_groups_stay_whole_where_low_bits_of_their_keys_differ():
    keys = pa.array([8, 9, 11, 12, 13, 15, 16, 17])
    batches = [pa.RecordBatch.from_arrays([keys.slice(i, 1)], ["key"]) for i in range(len(keys))]
    got = [part["key"].to_pylist() for part in whole_groups(iter(batches), "key", lambda rows: rows, size=1, low_bits=2)]
    assert got == [[8, 9, 11], [12, 13, 15], [16, 17]]


def test_short_lines_are_compared_too(spark):
    rows = [(1, "All rights reserved.\nred green blue grey\n--"), (2, "all rights reserved\nred green blue grey pink\n--"),
            (3, "No rights reserved.\nred green blue")]
    got = by_id(line_dedup.without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")), "removed_lines")
    assert got == {1: ([],), 2: ([0, 1],), 3: ([],)}


def test_later_copies_of_single_lines_go(spark):
    rows = [(1, f"{prose(11, 40)}\nRead more about this offer here\n{prose(12, 40)}"),
            (2, f"{prose(13, 40)}\nRead more about this offer here\n{prose(14, 40)}")]
    got = by_id(repeats.without_repeats(spark.createDataFrame(rows, "doc_id long, text string")), "text")
    assert got == {1: (rows[0][1],), 2: (f"{prose(13, 40)}\n{prose(14, 40)}",)}


def test_passages_inside_sentences_go(spark):
    shared = prose(21, 90).replace(".", "")
    rows = [(1, f"here it opens {shared} and goes on"), (2, f"{prose(22, 30)} Another start {shared} another end."),
            (3, "so " * 60)]
    got = by_id(repeats.without_repeats(spark.createDataFrame(rows, "doc_id long, text string")), "text", "removed")
    assert got[1] == (rows[0][1], [])
    assert got[2][0].startswith(f"{prose(22, 30)} Another start ") and got[2][0].endswith(" another end.")
    assert len(set(got[2][0].split()) & set(shared.split())) < 2 * repeats.WINDOW
    assert got[3][0].split() == ["so"] * 25


def test_test_passages_are_found_word_by_word(spark, docs):
    inside = " ".join(prose(4, 20_000).replace(".", "").split()[15_000:15_020]).upper()
    benchmark = spark.createDataFrame([("a", inside), ("b", "one"), ("c", None), ("d", ""), (None, "short")],
                                      "item_id string, text string")
    found = decontamination.find_items(docs, benchmark)
    got = by_id(found.withColumn("hit", decontamination.words_hit()), "n_words", "hit", "found")
    assert got[9][:2] == (20_000, 20) and [x["item"] for x in got[9][2]] == ["a"]
    assert got[8][:2] == (2, 1) and got[5][:2] == (0, 0) and got[1][1] == 0


def test_best_fit_reaches_the_bound_and_sequences_are_gapless(spark):
    lengths = np.random.default_rng(5).integers(1, 2049, 3000)
    pieces = spark.createDataFrame([(i, 0, int(n)) for i, n in enumerate(lengths)], "doc_id long, piece int, length long")
    placed = packing.pack(pieces, part_rows=1000).toPandas().sort_values(["sequence_id", "offset"])
    assert sorted(placed["doc_id"]) == list(range(3000))
    ends = placed.groupby("sequence_id")["length"].agg("sum")
    assert ends.max() <= 2048 and (placed.groupby("sequence_id")["length"].cumsum() - placed["length"] == placed["offset"]).all()
    assert packing.fewest(lengths) <= len(ends) <= packing.fewest(lengths) * 1.03
    assert packing.fewest(np.array([1025] * 7)) == 7


def test_embeddings_link_like_all_pairs(spark):
    random = np.random.default_rng(3)
    points = random.normal(size=(40, 20))
    points = np.concatenate((points, points[:20] + random.normal(scale=0.08, size=(20, 20))))
    rows = [(i, p.tolist(), i % 2) for i, p in enumerate(points)]
    odd = [(90, None, 1), (91, [0.0] * 20, 1), (92, [float("nan")] * 20, 1), (93, points[0].tolist(), None), (94, [], 0)]
    got = {r["vec_id"]: r["n_links"] for r in embedding_join.near_duplicates(
        spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")).collect()}
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    same = np.arange(60)[:, None] % 2 == np.arange(60) % 2
    assert [got[i] for i in range(60)] == (((unit @ unit.T >= 0.93) & same).sum(axis=1) - 1).tolist()
    assert all(got[i] == 0 for i in range(90, 95))


def test_embeddings_link_across_slices(spark, monkeypatch):
    monkeypatch.setattr(embedding_join, "SLICE", 9)
    random = np.random.default_rng(5)
    points = np.repeat(random.normal(size=(20, 16)), 3, axis=0) + random.normal(scale=0.15, size=(60, 16))
    rows = [(i, p.tolist(), 1) for i, p in enumerate(points)] + [(60, [1e200] * 16, 1), (61, [2e200] * 16, 1)]
    got = {r["vec_id"]: r for r in embedding_join.near_duplicates(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.93
    assert [got[i]["n_links"] for i in range(60)] == (near.sum(axis=1) - 1).tolist()
    reach = np.linalg.matrix_power(near.astype(np.int64), 8) > 0
    assert [got[i]["component_id"] for i in range(60)] == reach.argmax(axis=1).tolist()
    assert got[61]["component_id"] == 60 and got[60]["n_links"] == 1


def test_embedding_join_stores_less_than_its_input(spark):
    folder = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))
    before = sum(p.stat().st_size for p in folder.rglob("*.parquet"))
    points = np.random.default_rng(7).normal(size=(3000, 64))
    vectors = spark.createDataFrame([(i, p.tolist(), 1) for i, p in enumerate(points)], "vec_id long, embedding array<double>, label int")
    assert embedding_join.near_duplicates(vectors).count() == 3000
    assert sum(p.stat().st_size for p in folder.rglob("*.parquet")) - before < points.nbytes


def test_language_model_counts_and_odd_texts(docs):
    got = by_id(language_model.score(docs, F.lit(True)), "n_tokens", "n_known", "base_score", "score")
    assert got[5] == got[6] == got[7] and got[5][:2] == (1, 1) and got[8][0] == 3
    assert all(np.isfinite(v[3]) for v in got.values()) and got[1][3] > got[1][2]


def test_classifiers_learn_and_score_odd_texts(spark, docs):
    texts = [(i, prose(i, 60) + (" You vile beast." if i % 4 == 0 else "")) for i in range(100, 300)]
    learned = spark.createDataFrame(texts, "doc_id long, text string")
    labels = learned.select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic"))
    model = toxicity.train(learned, labels)
    got = by_id(toxicity.score(learned, model), "score", "sentences")
    assert all((v[0] >= 0.5) == (k % 4 == 0) for k, v in got.items())
    span = got[100][1][0]
    assert "vile beast" in dict(texts)[100][span["start"]:span["end"]]
    plain = "\n".join(t for i, t in texts if i % 4) * 80
    assert len(plain) > 1 << 20
    long = toxicity.score_texts(pa.array([plain, plain + "\nYou vile beast.\n" + plain]), model)[0]
    assert long[0] < 0.1 and long[1] >= 0.5
    machine = quality.train(learned, labels, "toxic")
    for frame in (toxicity.score(docs, model), quality.score(docs, machine)):
        scores = [r["score"] for r in frame.collect()]
        assert len(scores) == 11 and all(0 <= s <= 1 for s in scores)


def test_empty_tables(docs):
    none = docs.limit(0)
    for frame in (jaccard_join.near_copies(none), line_dedup.without_repeated_lines(none), repeats.without_repeats(none),
                  language_model.score(none, F.lit(True))):
        assert frame.count() == 0
    labels = docs.limit(0).select("doc_id", F.lit(1).alias("toxic"))
    assert [r["score"] < 0.5 for r in toxicity.score(docs, toxicity.train(none, labels)).collect()] == [True] * docs.count()
    assert {r["score"] for r in quality.score(docs, quality.train(none, labels, "toxic")).collect()} == {0.5}
