"""Turn crawled documents into packed training sequences, stage by stage.

Every stage takes what the one before it kept, as a stored table, and all but
the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm import decontaminate, near_duplicates, packing, secrets, toxicity
from skyledger.session import fresh_path
from skyledger.sources.tables import read_table


def whole(docs: DataFrame) -> Column:
    """A document's columns as one value, so that no name clashes with what a stage adds."""
    return F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that read as toxic, by a classifier learnt from the labelled ones among them.

    Texts that are null or empty stay, as do repeated rows.
    """
    model = toxicity.learn_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return toxicity.score_toxicity(docs.select(whole(docs), "text"), model).where("score < 0.5").select("doc.*")


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of exact or near copies, that with the least place in the files.

    ``docs`` is read from files: a row is known by its file and its place there,
    which stay the same however the files are split among executors.  Each null
    text stays.
    """
    place = F.struct(F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row")).alias("place")
    numbered = docs.select(whole(docs), "text", place)
    classes = near_duplicates.group_copies(numbered, "place")
    copies = classes.where("place != class_id").select("place")
    return numbered.join(copies, "place", "left_anti").select("doc.*")


def drop_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item; null and empty texts stay."""
    found = decontaminate.find_passages(docs.select(whole(docs), "text"), read_table(spark, sf_dir, "benchmark"))
    return found.where("n_hit = 0").select("doc.*")


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials in the texts and bring ``n_chars`` up to date; every document stays."""
    found = secrets.redact(secrets.find_secrets(docs.select(whole(docs), "text")))
    changed = {"text": F.col("text"), "n_chars": F.length("text")}
    return found.select(*((changed[c].cast(docs.schema[c].dataType) if c in changed else F.col(f"doc.`{c}`")).alias(c)
                          for c in docs.columns))


def pack_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' tokens into sequences of 2048."""
    return packing.pack_pieces(packing.token_pieces(docs, packing.vocabulary_path()).withColumnRenamed("id", "doc_id"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_copies),
    ("benchmark passages", drop_benchmarks),
    ("secrets", hide_secrets),
    ("packing", pack_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, storing the result of each."""
    folder = fresh_path(spark, "pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
