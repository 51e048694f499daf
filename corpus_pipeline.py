"""Turn raw documents into packed training sequences.

Five stages run one after another; each works on the documents that the stage
before has kept, written as Parquet in between:

quality            documents that the quality classifier rejects go
near_copies        one document of each group of copies and near copies stays
repeated_passages  passages that occur elsewhere are cut out of the texts
benchmark_leaks    documents that hold a benchmark item go
packing            what is left is tokenised and packed into sequences
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm import benchmark_leaks, near_copies, packing, quality, repeated_spans
from starloom.session import new_work_dir


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose quality score is below the threshold. Rows with
    null or empty texts are scored like any other."""
    weights = quality.fit_quality(spark.read.parquet(f"{sf_dir}/labels.parquet"), docs)
    scored = quality.score_quality(docs, weights, score_col="quality score")
    return scored.where(F.col("quality score") >= quality.KEEP_FROM).select(*docs.columns)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of texts that share four fifths of their five-word runs, directly or
    through others, keep the one with the smallest id, and of repeated rows one.
    Texts without words stay. A text without an id stays if no other is like it,
    and different texts with the same id are documents of their own."""
    ids = docs.agg(F.count("*"), F.count("doc_id"), F.count_distinct("doc_id")).first()
    if len(set(ids)) == 1:
        found = near_copies.near_copies(docs, size=5, percent=80)
        return docs.join(found.where("doc_id <> component_id").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)
    # Ids don't tell all rows apart, so rows get a key of their own.
    rows = docs.dropDuplicates(["doc_id", "text"]).withColumn("row key", F.xxhash64("doc_id", "text"))
    found = near_copies.near_copies(rows, size=5, percent=80, id_col="row key")
    choice = F.struct(F.col("doc_id").isNull().alias("no id"), "doc_id", "row key")
    kept = rows.select("doc_id", "row key").join(found, "row key").groupBy("component_id").agg(F.min(choice).alias("kept"))
    return rows.join(kept.select("kept.row key"), "row key", "left_semi").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 200 bytes and more that occur elsewhere, and count the
    characters anew. Every document stays, if need be with an empty text."""
    return repeated_spans.remove_repeated(docs).withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item, edited or not. Short items
    alone are no reason: they also occur in texts that never saw the benchmark.
    Each text is judged for itself, so one that shares its id with a leaking
    text stays, and a leaking text without an id goes."""
    key = F.xxhash64("doc_id", "text")
    leaks = benchmark_leaks.find_leaks(docs.select(key.alias("row key"), "text"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"), id_col="row key")
    found = leaks.where("not short").select("row key").distinct()
    return docs.join(found, key == found["row key"], "left_anti")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give every document, or piece of a long one, its place in a sequence."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality", keep_good),
    ("near_copies", keep_one_copy),
    ("repeated_passages", cut_repeated_passages),
    ("benchmark_leaks", drop_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = new_work_dir(spark, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
