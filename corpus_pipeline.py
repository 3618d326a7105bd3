"""From raw documents to a cleaned corpus that a tokenizer can read back.

Each stage takes (spark, docs, tables_dir), works on all documents that the one
before kept, and returns those it keeps; its result is stored as Parquet and read
as the next one's documents. Rows that share a doc_id stay or go together; those
without one get an id from their text first, so that they are judged like all others.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.llm import bpe, decontaminate, neardup, pii, quality
from fleetpulse.llm.tables import saved


def _without(docs: DataFrame, gone: DataFrame) -> DataFrame:
    return docs.join(gone.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def with_ids(docs: DataFrame) -> DataFrame:
    """Fills missing ids with negative ones made from the text; equal texts share one."""
    kind = docs.schema["doc_id"].dataType
    made = -1 - F.pmod(F.xxhash64(F.coalesce("text", F.lit(""))), F.lit((1 << 31) - 1))
    return docs.withColumn("doc_id", F.coalesce("doc_id", made.cast(kind)))


def drop_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return _without(docs, quality.judge_quality(docs, spark.read.parquet(f"{tables_dir}/labels.parquet")).where("not kept"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The first document of each group of near duplicates."""
    return _without(docs, neardup.near_duplicates(docs).where("not kept"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark passage."""
    return _without(docs, decontaminate.benchmark_overlaps(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet")))


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    masked = pii.mask_personal_data(docs)
    return masked.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else masked


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document: doc_id, ids, and the text decoded from them."""
    return bpe.encode_and_decode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", mask_personal_data),
    ("encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table, each stored before the next begins."""
    docs = with_ids(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, tables_dir), name)
    return STAGES[-1][1](spark, docs, tables_dir)
