"""From raw documents to packed training sequences, one stage after another.

Each stage works on all rows that the one before kept.  Its result is written to the
shared folder and read again, so a later failure never repeats finished stages.

Repeated rows are treated as copies: one line, and one document, of them stays.  Null and
empty texts are clean and count as one empty document each; rows without an id are kept
but never compared.  An empty table gives an empty result.  Columns of the documents
keep their values, whatever their names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.llm import decontamination, jaccard_join, line_dedup, packing, toxicity
from pricelake.llm.common import light, stored


def _apart(docs: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """Documents whose other columns have names that no operator uses, and how to name them back."""
    names = {c: f"_own_{c}" for c in docs.columns if c not in ("doc_id", "text", "lang", "source", "n_chars")}
    return docs.withColumnsRenamed(names), {new: old for old, new in names.items()}


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents with an offending sentence."""
    model = toxicity.train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return toxicity.without_toxic(docs, model)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take later near-copies of lines out of the texts; documents with nothing else go."""
    apart, names = _apart(docs)
    found = line_dedup.without_repeated_lines(apart)
    changed = F.size("removed_lines") > 0
    return found.where(~changed | (F.trim(F.regexp_replace("text", r"\s+", " ")) != "")).withColumn(
        "n_chars", F.when(changed, F.length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType)
    ).select(*apart.columns).withColumnsRenamed(names)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, that of the smallest id, of each group of near-copies."""
    gone = stored(jaccard_join.near_copies(docs).where("not kept").select(F.col("doc_id").alias("_gone")), "copies")
    return docs.join(light(gone, 16), F.col("doc_id").cast("long") == F.col("_gone"), "left_anti")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents of which a twentieth or more is benchmark passages."""
    apart, names = _apart(docs)
    found = decontamination.find_items(apart, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return found.where(~decontamination.is_contaminated(decontamination.words_hit(), F.col("n_words"))).select(
        *apart.columns).withColumnsRenamed(names)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the documents' token pieces, with their ids, in as few training sequences as possible."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack_tokens(packing.token_pieces(docs, path))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("n-gram Jaccard join", drop_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; the result is the placed token pieces."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
