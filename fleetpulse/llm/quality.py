"""Quality rules: plain text statistics, then likeness to trusted documents.

Trusted documents and the raw corpus each give a multinomial distribution over
hashed two-word sequences. A document's score is the logarithm of the
ratio of its likelihoods under the two, divided by its number of sequences. A
document goes if its score is below a threshold, which is the same for all.

Everything is DataFrame functions. There is one weight for each bucket, a fixed
number whatever the corpus, so their table is broadcast, and each document's sum
is made where it is read: only one short row a document is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.llm.tables import saved
from fleetpulse.llm.words import hashes, let, window_starts, words

BUCKETS = 1 << 16
#: Trusted documents are the labelled good ones, at most this many, taken by hash.
TRUSTED_DOCS = 10_000
#: Sequences of the raw corpus that are added to those of the trusted documents.
SMOOTHING = 1 << 16
MIN_SCORE = -0.3
MIN_WORDS = 50
MAX_REPEATED_PCT = 50
SYMBOLS = "#*$%&|<>"
_STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _repeated_words(hashed: Column) -> Column:
    """Words inside three-word windows that occur twice or more in the text."""

    def covered(windows: Column) -> Column:
        # Sorted by hash, a repeated window stands next to its equal.
        def repeated(ordered: Column) -> Column:
            at = F.filter(ordered, lambda w: w["again"])
            return F.sort_array(F.transform(at, lambda w: w["at"]))

        pairs = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
        marked = let(pairs, lambda p: F.transform(p, lambda w, i: F.struct(w["at"].alias("at"), _same(p, w, i).alias("again"))))
        # Each window adds the words that the one before it did not cover.
        added = let(repeated(marked), lambda s: F.transform(s, lambda a, i: F.least(F.lit(3), F.coalesce(a - F.get(s, i - 1), F.lit(3)))))
        return F.aggregate(added, F.lit(0), lambda total, n: total + n)

    def threes(w: Column) -> Column:
        return F.transform(window_starts(w, 3), lambda i: F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)))

    return let(let(hashed, threes), lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(covered(h)))


def _same(pairs: Column, window: Column, i: Column) -> Column:
    before, after = F.get(pairs, i - 1)["hash"], F.get(pairs, i + 1)["hash"]
    return F.coalesce(before == window["hash"], F.lit(False)) | F.coalesce(after == window["hash"], F.lit(False))


def _pairs(hashed: Column) -> Column:
    """Buckets of every pair of neighbouring words."""

    def buckets(w: Column) -> Column:
        return F.transform(window_starts(w, 2), lambda i: F.xxhash64(F.get(w, i), F.get(w, i + 1)).bitwiseAND(BUCKETS - 1).cast("int"))

    return let(hashed, buckets)  # the optimizer may put the expression for the words in place of their column


def text_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` with the words of each text and the plain statistics of it."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.btrim(line, F.lit(" \t\n\x0b\x0c\r"))) > 0)
    return (
        docs.withColumn("words", words(F.col("text")))
        .withColumn("n_words", F.size("words").cast("long"))
        .withColumn("word_chars", F.char_length(F.array_join("words", "")).cast("long"))
        .withColumn("n_symbols", F.length(F.regexp_replace(text, f"[^{SYMBOLS}]+", "")).cast("long"))
        .withColumn("n_dup_lines", let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"))
        .withColumn("n_repeat_words", _repeated_words(hashes(F.col("words"))).cast("long"))
    )


def sequence_weights(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """How much each bucket speaks for a trusted document: columns bucket, weight.

    The raw corpus is all of ``docs``; trusted are those that ``labels`` (doc_id,
    quality, toxic) call good and not toxic. Without any, all weights are 0.
    """
    good = labels.where("quality = 1 and coalesce(toxic, 0) = 0 and doc_id is not null").select("doc_id").distinct()
    trusted = good.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRUSTED_DOCS).withColumn("trusted", F.lit(1))
    rows = docs.select("doc_id", words(F.col("text")).alias("words")).join(F.broadcast(trusted), "doc_id", "left")
    buckets = rows.select("trusted", _pairs(hashes(F.col("words"))).alias("buckets")).select("trusted", F.explode_outer("buckets").alias("bucket"))
    counts = saved(buckets.where("bucket is not null").groupBy("bucket").agg(F.count("*").alias("raw"), F.count("trusted").alias("good")), "sequence-counts")
    all_raw, all_good = counts.agg(F.sum("raw"), F.sum("good")).first()
    if not all_good:
        return counts.select("bucket", F.lit(0.0).alias("weight"))
    by_raw = F.col("raw") / all_raw
    # Smoothed towards the raw corpus: the fewer trusted documents, the closer all weights are to 0.
    by_good = (F.col("good") + SMOOTHING * by_raw) / (all_good + SMOOTHING)
    return counts.select("bucket", F.log(by_good / by_raw).alias("weight"))


def judge_quality(docs: DataFrame, labels: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """The quality verdict on every row of ``docs`` (doc_id, text; other columns are not read).

    Returns doc_id, n_words, word_chars (characters in words), n_symbols,
    n_dup_lines (lines with a word that equal an earlier line), n_repeat_words
    (words in three-word windows that the text repeats), base_failed (fewer than
    50 words, or over half of them repeated), score and kept. A null or empty text
    has no words, so it fails and its score is 0.
    """
    weights = F.broadcast(sequence_weights(docs, labels))
    rows = text_statistics(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"))
    rows = rows.select(F.monotonically_increasing_id().alias("row"), "doc_id", *_STATISTICS, _pairs(hashes(F.col("words"))).alias("buckets"))
    scored = rows.select("row", "doc_id", *_STATISTICS, F.explode_outer("buckets").alias("bucket")).join(weights, "bucket", "left")
    same = [F.max(c).alias(c) for c in ("doc_id", *_STATISTICS)]  # equal in all lines of a row
    judged = scored.groupBy("row").agg(*same, F.coalesce(F.avg("weight"), F.lit(0.0)).alias("score")).drop("row")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PCT * F.col("n_words"))
    return judged.withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("score") >= min_score))
