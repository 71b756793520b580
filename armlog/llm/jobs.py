"""Ready-to-run text jobs: each reads its tables from a folder and returns one DataFrame."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from armlog.llm import (
    collocations,
    decontamination,
    extraction,
    language,
    licenses,
    near_duplicates,
    near_vectors,
    perplexity,
    pieces,
    quality,
    secrets,
)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _fold(key: str, folds: int) -> Column:
    """A stable fold number of a row, from the CRC-32 of its key's decimal text; 0 for a null key."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % folds, F.lit(0))


def language_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    docs = docs.withColumn("held_out", _fold("doc_id", 4) == 2)
    model = language.train(docs.where(~F.col("held_out")))
    found = language.identify(docs, model, ["doc_id", "held_out"])
    return found.select("doc_id", "held_out", "lang_pred", "score", "languages")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability that a document is of good quality, learned from four fifths of the labels."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    labels = _table(spark, data_dir, "labels").where(_fold("doc_id", 5) != 0)
    docs = docs.withColumn("held_out", _fold("doc_id", 5) == 0)
    found = quality.score(docs, quality.train(docs, labels), ["doc_id", "held_out"])
    return found.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which words of every document belong to a ten-word passage of a benchmark item, and of which items."""
    found = decontamination.find(
        _table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"), ["doc_id"]
    )
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, x: n + x["end"] - x["start"])
    return found.select(
        "doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
        "spans",
    )


def document_perplexity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probabilities of every document under models of six sevenths of the documents."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    docs = docs.withColumn("held_out", _fold("doc_id", 7) == 2)
    model = perplexity.train(docs.where(~F.col("held_out")))
    found = perplexity.score(docs, model, ["doc_id", "held_out"])
    found = found.withColumn("train_tokens", F.lit(model.tokens).cast("long"))
    return found.select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return extraction.extract(_table(spark, data_dir, "pages"), ["page_id", "url"])


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents, linked at a similarity of 0.75 on five-word shingles."""
    return near_duplicates.similar_groups(_table(spark, data_dir, "documents"))


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate embeddings, linked at a cosine of 0.9."""
    return near_vectors.link_vectors(_table(spark, data_dir, "embeddings"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document: counts of the basic kinds, and the places of all kinds."""
    found = secrets.find(_table(spark, data_dir, "documents").select("doc_id", "text"))
    basic = F.filter("secrets", lambda x: x["rank"] < len(secrets.BASE))
    kinds = F.transform("secrets", lambda x: x["kind"])
    counts = [
        (F.size("secrets") - F.size(F.array_remove(kinds, rule.kind))).cast("long").alias(f"n_{rule.kind}")
        for rule in secrets.BASE
    ]
    base = F.sha2(secrets.listed(basic), 256).alias("base_sha256")
    return found.select("doc_id", *counts, base, secrets.listed(F.col("secrets")).alias("spans"))


def encode_documents(docs: DataFrame, model: str | None = None, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns, every document's piece ids, and whether decoding them gives its text again.

    ``model`` is the path of a SentencePiece byte-pair model, by default the one in the
    folder that the environment variable ``TOKENIZER_DIR`` names.
    """
    known = pieces.load(model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    found = pieces.encode(docs, pieces.prepare(docs, known), list(keep))
    return found.select(*keep, F.size("piece_ids").cast("long").alias("n_pieces"), "piece_ids", "restored")


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as SentencePiece ids."""
    return encode_documents(_table(spark, data_dir, "documents"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices in every document: where the basic ones stand word for word, and all labels.

    ``score`` is 1 for a document with an unaltered notice, less for altered ones, 0 without any.
    """
    found = licenses.find(_table(spark, data_dir, "documents"), ["doc_id"])
    said = [notice for _, notice in licenses.BASE]
    exact = F.filter("licenses", lambda x: (x["edits"] == 0) & x["notice"].isin(said))
    found = found.withColumn("base", exact)
    labels = lambda of: F.array_join(F.array_sort(F.array_distinct(F.transform(of, lambda x: x["label"]))), ",")
    alike = F.transform("licenses", lambda x: 1 - x["edits"] / F.length(x["notice"]))
    return found.select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min(F.transform("base", lambda x: x["word"])).alias("first_word"),
        F.array_max(F.transform("base", lambda x: x["word"])).alias("last_word"),
        labels("base").alias("base_labels"),
        labels("licenses").alias("labels"),
        F.coalesce(F.array_max(alike), F.lit(0.0)).alias("score"),
        "licenses",
    )


def word_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 strongest phrases of two to four words in each language."""
    return collocations.strongest(_table(spark, data_dir, "documents"))
