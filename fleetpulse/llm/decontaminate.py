"""Documents that contain passages of a benchmark, by spaced seeds.

A seed is a mask over a few neighbouring words that ignores fixed positions. The
words under the mask are hashed at every position of the benchmark items and of
the documents, and equal hashes are hits; a passage in which single words were
replaced still has hits where the replaced words fall on ignored positions. Around each
hit the document is laid beside the item and the equal words are counted, so what
counts in the end is the words, not the hash.

Everything is DataFrame functions. The seeds of the benchmark, each with the few
words around it, are broadcast if they are small enough in bytes, and joined by a
shuffle otherwise, with the same result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.llm.tables import saved
from fleetpulse.llm.words import hashes, let, window_starts, words

#: Positions of the words that count; the words between them may differ. Together they
#: hit every item of 9 to 16 words of which 75 percent are left, whichever were replaced.
MASKS = ((0, 1, 3, 4), (0, 2, 3, 5), (0, 1, 2, 6, 7, 8))
#: Shorter items are too common as ordinary phrases: only a document that is such an item, word for word, holds it.
MIN_ITEM_WORDS = 9
#: Words compared around a hit, and how many of them must be equal, in percent.
CONTEXT = 16
MIN_EQUAL_PCT = 75
BROADCAST_BYTES = 64 << 20


def _seeds(hashed: Column) -> Column:
    """Hash under every mask at every position, with the position."""

    def under(mask: tuple[int, ...], number: int, w: Column) -> Column:
        one = lambda i: F.struct(F.xxhash64(F.lit(number), *(F.get(w, i + k) for k in mask)).alias("seed"), i.alias("at"))
        return F.transform(window_starts(w, mask[-1] + 1), one)

    return let(hashed, lambda w: F.concat(*(under(mask, number, w) for number, mask in enumerate(MASKS))))


def _whole(hashed: Column) -> Column:
    """Hash of all words of a short text, in the form of ``_seeds``; nothing for others."""
    short = (F.size(hashed) > 0) & (F.size(hashed) < MIN_ITEM_WORDS)
    seed = F.struct(F.xxhash64(F.lit(len(MASKS)), hashed).alias("seed"), F.lit(0).alias("at"))
    return F.filter(F.array(seed), lambda _: short)


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, min_equal_pct: int = MIN_EQUAL_PCT) -> DataFrame:
    """Documents and the benchmark items of which they hold a passage.

    Reads doc_id and text of ``docs``, item_id and text of ``benchmark``, and
    compares words lower-cased. Returns one row for each pair: doc_id, item_id,
    n_equal (the most equal words around a hit) and n_compared (of how many). A
    pair counts if, of the 16 words around a hit (or the whole item, if shorter), at
    least ``min_equal_pct`` percent are equal. An item of fewer than nine words
    counts only where it is the whole document. Null and empty texts overlap with
    nothing. Repeated rows give one row.
    """
    items = benchmark.select("item_id", words(F.lower("text")).alias("item_words")).distinct()
    # The stretch of the item around each seed, moved inside the item.
    size = F.least(F.lit(CONTEXT), F.size("item_words"))
    start = F.greatest(F.lit(0), F.least(F.col("at") - 3, F.size("item_words") - size))
    hashed = hashes(F.col("item_words"))
    placed = items.select("item_id", "item_words", F.inline(F.when(F.size("item_words") >= MIN_ITEM_WORDS, _seeds(hashed)).otherwise(_whole(hashed))))
    seeds = saved(placed.select("item_id", "seed", (F.col("at") - start).alias("into"), F.slice("item_words", start + 1, size).alias("theirs")), "seeds")
    if seeds.agg(F.coalesce(F.sum(F.octet_length(F.array_join("theirs", " ")) + 200), F.lit(0))).first()[0] <= BROADCAST_BYTES:
        seeds = F.broadcast(seeds)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), words(F.lower("text")).alias("words"))
    rows = rows.select("doc_id", "words", let(hashes(F.col("words")), lambda w: F.concat(_seeds(w), _whole(w))).alias("seeds"))
    # The outer form: for the other, the optimizer adds a filter that computes all seeds once more.
    hits = rows.select("doc_id", "words", F.inline_outer("seeds")).join(seeds, "seed")
    # The document's words beside the stretch.
    beside, size = F.col("at") - F.col("into"), F.size("theirs")
    # Before the document's first word there is nothing to compare.
    missing = F.greatest(F.lit(0), -beside)
    ours = F.concat(F.array_repeat(F.lit(""), missing), F.slice("words", F.greatest(beside, F.lit(0)) + 1, F.greatest(size - missing, F.lit(0))))
    pairs = hits.select("doc_id", "item_id", size.alias("n_compared"), "theirs", ours.alias("ours"))
    # Naming each side twice keeps the slices in the join's own stage, so its output rows stay short.
    equal = F.when(
        (F.size("theirs") > 0) & (F.size("ours") > 0), F.size(F.filter(F.zip_with("theirs", "ours", lambda a, b: a.eqNullSafe(b)), lambda same: same))
    )
    counted = pairs.select("doc_id", "item_id", "n_compared", equal.alias("n_equal"))
    best = counted.groupBy("doc_id", "item_id").agg(F.max("n_equal").alias("n_equal"), F.max("n_compared").alias("n_compared"))
    return best.where(100 * F.col("n_equal") >= min_equal_pct * F.col("n_compared"))
