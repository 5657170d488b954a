"""Corpus queries over a folder of tables: each takes ``(spark, root)``.

They apply the operators of this package with production parameters to whole
tables.  Tokenizer files are found in the folder ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.llm import (collocations, decontamination, embedding_join, jaccard_join, language_id, language_model,
                           licenses, line_dedup, packing, quality, repeats, toxicity)
from pricelake.llm.common import fold


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from the labelled ones outside the held-out third."""
    docs = _table(spark, root, "documents")
    held_out = fold("doc_id", 3) == 1
    pieces = language_id.read_pieces(_tokenizer("byte_bpe_multi_50k.tiktoken"))
    model = language_id.train(docs.where(~held_out), pieces)
    return language_id.identify(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def duplicate_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Vectors of one label linked by a cosine of 0.93 or more, with their groups."""
    return embedding_join.near_duplicates(_table(spark, root, "embeddings"))


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Documents linked by a shingle similarity of 0.8 or more, with their groups."""
    return jaccard_join.near_copies(_table(spark, root, "documents"))


def packed_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Place of every token piece of every document in sequences of 2048 tokens."""
    pieces = packing.token_pieces(_table(spark, root, "documents"), _tokenizer("word_bpe_49k.json"))
    placed = packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))
    return placed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def text_probabilities(spark: SparkSession, root: str) -> DataFrame:
    """Log-probability of every document under a model of six sevenths of them."""
    held_out = fold("doc_id", 7) == 2
    return language_model.score(_table(spark, root, "documents"), ~held_out).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document is test passages, and which items they come from."""
    found = decontamination.find_items(
        _table(spark, root, "documents").select("doc_id", "text"), _table(spark, root, "benchmark"))
    items = F.array_sort(F.array_distinct(F.transform("found", lambda x: x["item"])))
    counted = found.select("doc_id", "n_words", decontamination.words_hit().alias("n_hit"), items.alias("items"))
    return counted.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        decontamination.is_contaminated(F.col("n_hit"), F.col("n_words")).alias("contaminated"))


def lines_deduplicated(spark: SparkSession, root: str) -> DataFrame:
    """Every document without later near-copies of lines, and the numbers of those."""
    return line_dedup.without_repeated_lines(_table(spark, root, "documents").select("doc_id", "text"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, learned from labels outside the held-out quarter."""
    docs, held_out = _table(spark, root, "documents"), fold("doc_id", 4) == 2
    model = quality.train(docs, _table(spark, root, "labels").where(~held_out), metadata=("n_chars",))
    return quality.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document and its offending sentences, learned from labels outside the held-out fifth."""
    docs, held_out = _table(spark, root, "documents"), fold("doc_id", 5) == 0
    model = toxicity.train(docs, _table(spark, root, "labels").where(~held_out))
    return toxicity.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "sentences")


def passages_deduplicated(spark: SparkSession, root: str) -> DataFrame:
    """Every document without later copies of repeated passages, and where those were."""
    return repeats.without_repeats(_table(spark, root, "documents"))


def license_labels(spark: SparkSession, root: str) -> DataFrame:
    """Licenses named in every document: where set phrases stand, and labels of notices held in large part."""
    found = licenses.find_licenses(_table(spark, root, "documents"))
    places = F.filter("found", lambda x: x["phrase"])

    def joined(parts: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(parts, lambda x: x["label"]))), ",")
    starts = F.transform("places", lambda x: x["first"])
    return found.withColumn("places", places).select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), joined(F.col("places")).alias("base_labels"),
        joined(F.col("found")).alias("labels"),
        F.coalesce(F.array_max(F.transform("found", lambda x: x["share"])), F.lit(0.0)).alias("score"))


def phrase_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2000 strongest collocations of two or three words in each language."""
    found = collocations.find_collocations(_table(spark, root, "documents"))
    return collocations.strongest(found, 2000).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
