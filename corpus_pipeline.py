"""Prepares a document table for training, stage by stage.

Each stage takes the documents that the stage before it kept and is written to
the shared checkpoint folder before the next one reads it, so a stopped stage
starts again from complete input.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from songbook.llm import packing, simhash, substring_dedup, toxicity
from songbook.llm.frames import saved, table
from songbook.llm.queries import HELD_OUT


def _set_aside(docs: DataFrame) -> DataFrame:
    """``docs`` with all columns but id and text under names that no operator uses."""
    return docs.toDF(*[c if c in ("doc_id", "text") else f"set_aside_{i}" for i, c in enumerate(docs.columns)])


def _restored(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` under their own names, from rows made with :func:`_set_aside`."""
    return rows.select(_set_aside(docs).columns).toDF(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a classifier learned from ``labels`` does not call toxic; null and empty texts are scored like others."""
    model = toxicity.train(docs, table(spark, sf_dir, "labels"), f"not ({HELD_OUT})")
    return _restored(toxicity.score(_set_aside(docs), model).where("predicted = 0"), docs)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate component: the one with the smallest doc_id.

    Rows are told apart by a key of their own, since a doc_id can be null or repeated.
    Texts without words are near-duplicates of each other, so one of them stays.
    """
    rows = saved(_set_aside(docs).withColumn("row_key", F.monotonically_increasing_id()), "keyed-documents")
    found = simhash.near_duplicates(rows.select(F.col("row_key").alias("doc_id"), "text"), width=3, max_bits=3)
    first = (found.select(F.col("doc_id").alias("row_key"), "component_id").join(rows.select("row_key", "doc_id"), "row_key")
             .groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")).alias("first"))
             .select("first.row_key"))
    return _restored(rows.join(first, "row_key", "left_semi"), docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that earlier ones hold; untouched texts stay as they are, null ones null.

    If there is a column ``n_chars``, it follows the text.
    """
    cut = F.col("n_removed") > 0
    found = substring_dedup.remove_repeated_windows(_set_aside(docs)).withColumn("text", F.when(cut, F.col("kept_text")).otherwise(F.col("text")))
    if "n_chars" in docs.columns:
        n_chars = f"set_aside_{docs.columns.index('n_chars')}"
        found = found.withColumn(n_chars, F.when(cut, F.length("text")).otherwise(F.col(n_chars)).cast(docs.schema["n_chars"].dataType))
    return _restored(found, docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences that hold every token of the documents once."""
    return packing.pack_documents(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents of ``sf_dir``."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs
