"""Language model scores.  The texts are made up."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricelake.llm import language_model


def test_scores_do_not_depend_on_how_the_table_is_split(spark):
    random = np.random.default_rng(6)
    rows = [(i, " ".join(f"w{n}" for n in random.integers(0, 10 + 20 * i, 80))) for i in range(24)]
    scores = [{r["doc_id"]: r["score"] for r in language_model.score(
        spark.createDataFrame(rows, "doc_id long, text string").coalesce(1).repartition(parts), F.lit(True)).collect()}
        for parts in (1, 12)]
    assert scores[0] == pytest.approx(scores[1], rel=1e-9)
