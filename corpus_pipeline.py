"""Prepares the ``documents`` table for training, stage by stage.

Each stage takes (spark, docs, tables_dir), works on all that the stage before
it kept, and returns a DataFrame that is written before the next stage reads
it. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kvartal.llm import decontamination, line_dedup, line_quality, near_duplicates, packing
from kvartal.session import run_folder


def _set_aside(docs: DataFrame) -> tuple[DataFrame, list[Column]]:
    """The documents with all columns but the key and the text under names that no operator uses, and what gives them back."""
    names = {c: c if c in ("doc_id", "text") else f"_own_{i}" for i, c in enumerate(docs.columns)}
    return docs.toDF(*names.values()), [F.col(new).alias(old) for old, new in names.items()]


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose lines the quality model finds good; it learns from the labelled ones among them."""
    model = line_quality.train(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    plain, columns = _set_aside(docs)
    return line_quality.score_documents(plain, model).where(F.col("score") >= line_quality.THRESHOLD).select(columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without lines that one with a smaller id holds; one that consists of such lines goes."""
    plain, columns = _set_aside(docs)
    cut = line_dedup.deduplicate_lines(plain).where("n_dropped < n_lines").select(columns)
    return cut.withColumn("n_chars", F.length("text").cast("bigint")).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest id."""
    surplus = near_duplicates.duplicate_groups(docs).where("doc_id != group_id").select("doc_id")
    return docs.join(surplus, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    leaks = decontamination.find_items(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token sequences for training: one row per piece of a document, with its ids."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality", keep_good_documents),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; what each keeps lies in a new folder below ``spark.checkpoint.dir``."""
    folder = run_folder(spark, "corpus_pipeline")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for number, (name, stage) in enumerate(STAGES, 1):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}-{name}")
        docs = spark.read.parquet(f"{folder}/{number}-{name}")
    return docs
