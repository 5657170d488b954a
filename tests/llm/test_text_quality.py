"""Features of the quality classifier.  The texts are made up."""

import numpy as np
import pyarrow as pa

from pricelake.llm import quality


def test_words_without_a_weight_count_for_the_scale():
    texts = pa.array(["common words and rarely seen ones", "common words"])
    row, feature, value = quality.features(texts)
    live = np.zeros(1 << quality.BITS, bool)
    live[feature[:2]] = True
    kept = (feature >= len(live)) | np.isin(feature, feature[:2])
    for got, expected in zip(quality.features(texts, live), (row, feature, value)):
        assert np.array_equal(got, expected[kept])


def test_numbers_beside_the_text_decide_where_texts_are_alike(spark):
    rows = [(i, "one plain text", None if i % 7 == 0 else float(10 ** (1 + 5 * (i % 2)))) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, visits double")
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)], "doc_id long, quality int")
    model = quality.train(docs, labels, metadata=("visits",))
    found = {r["doc_id"]: r["score"] for r in quality.score(docs, model).collect()}
    assert all((found[i] > 0.7) == (i % 2 == 1) for i in range(200) if i % 7)
    assert 0.2 < found[0] == found[7] < 0.8
