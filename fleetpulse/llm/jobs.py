"""Jobs over the corpus tables, each (spark, tables_dir) -> DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.llm import bpe, chat, decontaminate, language, neardup, passages, pii, quality, spelling, token_files, urls, warc, whitening

URL_RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_file_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document's ids lie in the token files, with a checksum of the ids read back."""
    read = token_files.stored_tokens(_table(spark, tables_dir, "documents"), _tokenizer("word_bpe_49k.json"), end_id=1)
    tokens = (F.octet_length("ids") / 4).cast("long")
    return read.select("doc_id", "start", tokens.alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the WARC archives of all pages hold for each page, without the payloads."""
    return warc.read_archives(warc.write_archives(_table(spark, tables_dir, "pages"))).drop("payload")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold passages of benchmark items, with the items."""
    return decontaminate.benchmark_overlaps(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics and the quality verdict of each document."""
    return quality.judge_quality(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def conversation_round_trip(conversations: DataFrame) -> DataFrame:
    """Digests of each conversation's turns and loss text, read back from the formatted text."""
    return chat.digest_conversations(chat.format_conversations(conversations))


def passage_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words kept and removed of each document after dropping passages of earlier ones."""
    kept = passages.remove_repeated_passages(_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document holds personal data, with counts for each kind of exact rule."""
    found = pii.find_personal_data(_table(spark, tables_dir, "documents"))
    exact = ("email", "ip", "card", "phone")

    def number(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    by_rule = F.filter("spans", lambda s: s["kind"].isin(*exact))
    return found.select("doc_id", *map(number, exact), F.sha2(listed(by_rule), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which pages to keep by their URL."""
    return urls.judge_urls(_table(spark, tables_dir, "pages"), URL_RULES)


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of each document, and which document of it stays."""
    return neardup.near_duplicates(_table(spark, tables_dir, "documents"))


def bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of each document's byte-level BPE ids and of the text decoded from them."""
    decoded = bpe.encode_and_decode(_table(spark, tables_dir, "documents"), _tokenizer("byte_bpe_50k.json"))
    ids = F.concat_ws(",", F.col("ids").cast("array<string>"))
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document, learnt from two thirds of them; held_out marks the others."""
    docs = _table(spark, tables_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    found = language.identify_languages(docs, language.learn_languages(docs.where(~held_out)))
    return found.withColumn("held_out", held_out)


def spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The usual form of every word of the documents."""
    return spelling.group_spellings(_table(spark, tables_dir, "documents"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whitened coordinates of every embedding; deviation is null where it exceeds 64 bits."""
    return whitening.whiten(_table(spark, tables_dir, "embeddings")).withColumn("deviation", F.expr("try_cast(deviation AS bigint)"))
