"""From raw documents to training tokens, in stages that each write their result.

A stage takes the session, the documents its predecessor kept and the folder of the
tables; it works on all of them.  All stages but the last return the columns of
documents: texts may have changed, rows may be gone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from armlog.llm import decontamination, jobs, language, near_duplicates, secrets
from armlog.llm.components import stored

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def _measured(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long")).select(COLUMNS)


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str, share: float = 0.65) -> DataFrame:
    """Keep documents mostly in one language; give them that language if they lack one.

    Documents without any letter go, as do those of which no language has ``share`` of the
    words.  If no document has both a text and a language, none can be learned: all with
    letters stay, and ``lang`` as it is.
    """
    found = language.identify(docs.select(COLUMNS), language.train(docs), COLUMNS)
    learned = F.nullif("lang_pred", F.lit(language.UNKNOWN))
    found = found.where(F.col("text").rlike(r"\p{L}") & (learned.isNull() | (F.col("score") >= share)))
    return found.withColumn("lang", F.coalesce("lang", learned)).select(COLUMNS)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates, once.

    Documents without an id can't be told apart and stay.  Different texts that share an id
    share its group: all stay if the id is the group's smallest, else all go.
    """
    groups = near_duplicates.similar_groups(docs)
    kept = groups.where("doc_id = component_id").select("doc_id").distinct()
    docs = docs.select(COLUMNS)
    return docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"]).union(docs.where("doc_id is null"))


def remove_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str, shortest: int = 8) -> DataFrame:
    """Cut benchmark passages out of texts; drop documents of which they are more than half.

    Passages of fewer than ``shortest`` words are everyday phrases and stay, unless one is
    more than half of its document.
    """
    items = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    found = decontamination.find(docs.select(COLUMNS), items, COLUMNS)
    return _measured(decontamination.remove(found, longest=shortest - 1))


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace credentials in texts by a mark."""
    return _measured(secrets.redact(secrets.find(docs.select(COLUMNS))))


def encode_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The piece ids of every text, with its language, by which training mixes are weighted."""
    return jobs.encode_documents(docs, keep=["doc_id", "lang"])


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark passages", remove_benchmark),
    ("secrets", redact_secrets),
    ("pieces", encode_texts),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``; each but the last is written and read again."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
