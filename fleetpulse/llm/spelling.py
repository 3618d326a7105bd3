"""Grouping of spelling variants: words that differ by one code point.

Words are compared through pivotal bigrams. Bigrams are ordered by how many
words hold them. A word's prefix are its three rarest bigrams, and its pivots two
of these that do not overlap, chosen by dynamic programming to be the rarest
pair. One edit destroys at most one pivot, so of two words that are one edit
apart, the one whose prefix ends earlier in the order has a pivot in the other's
prefix.

The edit lies on one side of the shared bigram. The other side is therefore
equal, which fixes the bigram's position, and so is one half of the edited side.
Both are part of the key that pivots and prefixes are joined on, so a frequent
bigram does not pair all words that hold it. Every candidate is verified.

Tables of words are small as compressed files, yet have a row for every word. All
joins of them are therefore merge joins: a broadcast would gather the vocabulary in
the driver.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.llm.tables import partitions, saved
from fleetpulse.llm.text import slices

MIN_LENGTH, MIN_COUNT = 5, 3
VARIED = 97  # one in so many words of a text loses a code point
_REMEMBERED = 200_000

Batches = Iterator[pa.RecordBatch]

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_LETTER = np.zeros(256, dtype=bool)
_LETTER[97:123] = True


def _crc_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, table >> 1 ^ np.uint32(0xEDB88320), table >> 1)
    return table


_CRC = _crc_table()


def _checksums(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, state: np.ndarray) -> np.ndarray:
    """CRC-32 of each run data[start:end], carried on from the CRC-32 of what stands before it."""
    crc, at = ~state, starts.copy()
    active = np.arange(len(starts))
    for _ in range(64):
        active = active[at[active] < ends[active]]
        if not len(active):
            return ~crc
        crc[active] = _CRC[(crc[active] ^ data[at[active]]) & 0xFF] ^ crc[active] >> 8
        at[active] += 1
    for k in active[at[active] < ends[active]]:  # the rest of very long runs
        crc[k] = ~np.uint32(zlib.crc32(data[at[k] : ends[k]].tobytes(), int(~crc[k])))
    return ~crc


def _count_words(batches: Batches) -> Batches:
    counts: Counter[bytes] = Counter()

    def rows() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.binary()).cast(pa.string()), pa.array(list(counts.values()), pa.int64())], names=["word", "n"])

    for batch in batches:
        for a, b, data, offsets in slices(batch["text"]):
            data = _LOWER[data]
            accented = data == 0xC3  # begins the two bytes of U+00C0 to U+00FF
            letters = _LETTER[data] | accented
            letters[1:] |= accented[:-1]
            edges = np.flatnonzero(np.diff(letters, prepend=False, append=False))
            starts, ends = edges[::2], edges[1::2]
            ids = [zlib.crc32(f"{'' if x is None else x}:".encode()) for x in batch["doc_id"].slice(a, b - a).to_pylist()]
            own = np.array(ids, dtype=np.uint32)[np.searchsorted(offsets, starts, side="right") - 1]
            checksums = _checksums(data, starts, ends, own)
            raw = data.tobytes()
            words = [raw[i:j] for i, j in zip(starts.tolist(), ends.tolist(), strict=True)]
            for k in np.flatnonzero(checksums % VARIED == 0).tolist():
                word = words[k].decode()
                cut = int(checksums[k]) % len(word)
                words[k] = (word[:cut] + word[cut + 1 :]).encode()
            counts.update(words)
            if len(counts) > _REMEMBERED:
                yield rows()
                counts.clear()
    if counts:
        yield rows()


def count_words(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Words of all texts and how often each occurs: word, n.

    A word is a longest run of A-Z, a-z and U+00C0 to U+00FF, with A-Z in lower
    case. To add misspellings like those of typed text, one in ``VARIED`` words of
    a text, told by the CRC-32 of its id and the word, loses a code point. Kept
    are words of at least ``MIN_LENGTH`` code points that occur ``MIN_COUNT``
    times. Null and empty texts have no words, a null id counts as an empty one, and
    repeated rows count each time.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    counted = texts.mapInArrow(_count_words, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return counted.where((F.col("n") >= MIN_COUNT) & (F.char_length("word") >= MIN_LENGTH))


def pivots(word: str, rank: dict[str, int], words_with: list[int]) -> tuple[list[int], tuple[int, int]]:
    """Positions of a word's prefix bigrams, and of its two pivots.

    The prefix are the three rarest bigrams and all others equal to the last of them.
    """
    ranks = [rank[word[i : i + 2]] for i in range(len(word) - 1)]
    last = sorted(ranks)[2]
    prefix = [i for i, r in enumerate(ranks) if r <= last]
    # Best single pivot up to each position, then the best pair that ends there.
    best_pair, best_one, waiting = None, None, []
    for i in prefix:
        cost = words_with[ranks[i]]
        while waiting and waiting[0][1] <= i - 2:
            best_one = min(filter(None, (best_one, waiting.pop(0))))
        if best_one:
            pair = (best_one[0] + cost, best_one[1], i)
            best_pair = min(filter(None, (best_pair, pair)))
        waiting.append((cost, i))
    return prefix, best_pair[1:]


def keys(word: str, at: int) -> Iterator[str]:
    """Join keys of the bigram at a position: all parts that one edit may leave equal.

    Each holds one whole side of the word with the bigram, and the near or the far
    half of the other side. That side may be shorter in the other word, so its
    length counts as it is and less one.
    """
    size = len(word)
    for rest in (size - at - 2, size - at - 3):
        if rest >= 0:
            half = rest // 2
            yield f"{rest}>{word[: at + 2 + half]}"
            yield f"{rest}>{word[: at + 2]}>{word[size - rest + half :]}"
    for rest in (at, at - 1):
        if rest >= 0:
            half = rest // 2
            yield f"{rest}<{word[at - rest + half :]}"
            yield f"{rest}<{word[:half]}<{word[at:]}"


def _index(common: list[str], words_with: list[int], only_pivots: bool) -> Callable[[Batches], Batches]:
    def run(batches: Batches) -> Batches:
        rank = {gram: k for k, gram in enumerate(common)}
        for batch in batches:
            for start in range(0, batch.num_rows, 2_000):
                words = batch["word"].slice(start, 2_000)
                found, sizes, lasts = [], [], []
                for word in words.to_pylist():
                    prefix, pair = pivots(word, rank, words_with)
                    own = {key for at in (pair if only_pivots else prefix) for key in keys(word, at)}
                    found += own
                    sizes.append(len(own))
                    lasts.append(max(rank[word[at : at + 2]] for at in prefix))
                each = pa.array(np.repeat(np.arange(len(words)), sizes))
                yield pa.RecordBatch.from_arrays([pa.array(found, pa.string()), words.take(each), pa.array(lasts, pa.int32()).take(each)], names=["key", "word", "last"])

    return run


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of distinct words that differ by one inserted, deleted or replaced code point.

    ``words`` has distinct words of at least four code points in column word and
    should be a stored table. Returns word and near, each pair in both orders. Only
    the numbers of words with each bigram reach the driver: for words of the
    letters up to U+00FF, at most 8,100.
    """
    grams = words.select(F.explode(F.transform(F.sequence(F.lit(1), F.char_length("word") - 1), lambda i: F.substring("word", i, F.lit(2)))).alias("gram"))
    table = grams.groupBy("gram").agg(F.count("*").alias("n")).orderBy("n", "gram").toPandas()
    common, words_with = table["gram"].tolist(), table["n"].tolist()
    schema = "key string, word string, last int"
    spread = words.select("word").repartition(partitions(words.sparkSession))  # a word is few bytes, but much work
    probes = spread.mapInArrow(_index(common, words_with, only_pivots=True), schema)
    index = spread.mapInArrow(_index(common, words_with, only_pivots=False), schema).toDF("key", "near", "near_last")
    close = (F.col("last") <= F.col("near_last")) & (F.col("word") != F.col("near")) & (F.levenshtein("word", "near", 1) == 1)
    found = probes.join(index.hint("merge"), "key").where(close).select("word", "near")
    return found.select(F.explode(F.array(F.struct("word", "near"), F.struct(F.col("near").alias("word"), F.col("word").alias("near")))).alias("p")).select("p.*").distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """The last word that each word's forms lead to: word, root.

    A form is at least twice as frequent as its word, so there are no circles, and
    every round doubles the steps taken.
    """
    steps = saved(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = saved(steps.join(further.hint("merge"), "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        steps = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return steps


def group_spellings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The usual form of every word of the texts (see ``count_words``).

    Returns one row for each word: word, form (its most frequent near word, if
    that occurs at least twice as often; of equally frequent ones the first in
    code-point order; else null), root (the last of the forms that follow from it,
    or the word itself), n, n_near (words one edit away) and form_n. Texts without
    words give no rows.
    """
    words = saved(count_words(docs, id_col, text_col), "words")
    pairs = near_words(words).join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")).hint("merge"), "near")
    best = pairs.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    judged = words.join(best.hint("merge"), "word", "left").select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(-F.col("best.less") >= 2 * F.col("n"), F.col("best")).alias("best"))
    forms = saved(judged.select("word", F.col("best.near").alias("form"), "n", "n_near", (-F.col("best.less")).alias("form_n")), "forms")
    roots = _roots(forms.where("form IS NOT NULL"))
    return forms.join(roots.hint("merge"), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
