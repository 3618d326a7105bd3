"""The language of texts, by error-correcting output codes.

Every language has a codeword of bits. For each bit, a binary classifier on
hashed byte trigrams tells the languages with a 1 from those with a 0. The
codeword that the answers contradict least gives the language, so one wrong
classifier is outvoted by the others.

The classifiers are log-odds of trigram frequencies. Training is therefore two
passes of counting over all labelled texts: the trigrams of each language, then
how often each classifier is right on each language, which weighs its vote.
Only sums for each language reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.llm.text import slices

BUCKETS = 1 << 16
AMBIGUOUS = 0.05  # least lead of the nearest codeword over the next
UNKNOWN = "und"
_SEED = 11

_FOLD = np.full(256, 32, dtype=np.uint8)  # all but letters and bytes of longer characters are spaces
_FOLD[97:123] = _FOLD[65:91] = np.arange(97, 123)
_FOLD[128:] = np.arange(128, 256)

Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class LanguageModel:
    """What the classifiers of one set of languages have learnt."""

    languages: list[str]
    codewords: np.ndarray  # a row for each language, a column for each bit: -1 or 1
    weights: np.ndarray  # a row for each bit, a column for each bucket
    votes: np.ndarray  # a row for each language: how far each bit counts


def codewords(languages: int) -> np.ndarray:
    """One row of -1 and 1 for each language.

    Every way to part a few languages in two is a bit; of many languages, ten
    bits for each doubling are drawn from these ways.
    """
    ways, wanted = (1 << max(languages - 1, 0)) - 1, 10 * max(languages - 1, 0).bit_length()
    if ways <= wanted:
        bits = (np.arange(1, ways + 1) >> np.arange(languages)[:, None]) & 1
    else:
        rng = np.random.default_rng(_SEED)
        bits = rng.permuted(np.tile(np.arange(languages) % 2, (wanted, 1)), axis=1).T
    return 2 * bits.astype(np.int8) - 1


def _trigrams(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Buckets of each text's trigrams, spaces around it included: as many as it has bytes.

    Yields (first row, row after the last, buckets, first trigram of each text).
    """
    for a, b, data, offsets in slices(column):
        letters = _FOLD[np.concatenate([[10], data])].astype(np.uint32)
        keys = letters[:-2] | letters[1:-1] << np.uint32(8) | letters[2:] << np.uint32(16)
        keys = np.delete(keys, offsets[1:-1] - 1)  # these reach into the next text
        yield a, b, (keys * np.uint32(0x9E3779B1) >> np.uint32(16)).astype(np.uint16), offsets - np.arange(len(offsets))


def _answers(model: LanguageModel, buckets: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Mean log-odds of each bit (column) for each text (row); 0 without a trigram."""
    out = np.zeros((len(first) - 1, len(model.weights)))
    for bit, weights in enumerate(model.weights):
        total = np.concatenate([[0.0], np.cumsum(weights[buckets], dtype=np.float64)])
        out[:, bit] = total[first[1:]] - total[first[:-1]]
    return out / np.maximum(np.diff(first), 1)[:, None]


def _count_trigrams(batches: Batches) -> Batches:
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        for a, b, buckets, first in _trigrams(batch["text"]):
            kinds = batch["lang"].slice(a, b - a).dictionary_encode()
            kind = np.repeat(kinds.indices.to_numpy(), np.diff(first))
            for k, lang in enumerate(kinds.dictionary.to_pylist()):
                counts[lang] = counts.get(lang, 0) + np.bincount(buckets[kind == k], minlength=BUCKETS)
    for lang, n in counts.items():
        used = np.flatnonzero(n)
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(used), pa.string()), pa.array(used, pa.int64()), pa.array(n[used], pa.int64())], names=["lang", "bucket", "n"])


def _count_hits(model: LanguageModel) -> Callable[[Batches], Batches]:
    def run(batches: Batches) -> Batches:
        row = {lang: k for k, lang in enumerate(model.languages)}
        hits, texts = np.zeros(model.codewords.shape), np.zeros(len(row), dtype=np.int64)
        for batch in batches:
            for a, b, buckets, first in _trigrams(batch["text"]):
                true = np.array([row[x] for x in batch["lang"].slice(a, b - a).to_pylist()])
                np.add.at(hits, true, _answers(model, buckets, first) * model.codewords[true] > 0)
                texts += np.bincount(true, minlength=len(row))
        yield pa.RecordBatch.from_arrays([pa.array(model.languages), pa.array(texts), pa.array(hits.astype(np.int64).tolist(), pa.list_(pa.int64()))], names=["lang", "texts", "hits"])

    return run


def learn_languages(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Train the classifiers on all texts that have a language.

    Rows without a language are left out, null texts count as empty, and other
    columns are not read. Repeated rows count as often as they occur. Without a
    labelled row the model knows no language. The driver receives 65,536 counts
    for each language.
    """
    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where("lang IS NOT NULL")
    counted = rows.mapInArrow(_count_trigrams, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(counted["lang"].unique())
    counts = np.full((len(languages), BUCKETS), 0.5)
    if languages:
        counts[np.searchsorted(languages, counted["lang"]), counted["bucket"]] += counted["n"]
    frequency = counts / counts.sum(axis=1, keepdims=True)
    code = codewords(len(languages))
    weights = np.zeros((code.shape[1], BUCKETS), dtype=np.float32)
    for bit, side in enumerate(code.T):
        weights[bit] = np.log(frequency[side > 0].mean(axis=0)) - np.log(frequency[side < 0].mean(axis=0))
    model = LanguageModel(languages, code, weights, np.ones(code.shape))
    if code.shape[1]:
        hits = rows.mapInArrow(_count_hits(model), "lang string, texts long, hits array<long>").select("lang", "texts", F.posexplode("hits").alias("bit", "hits"))
        for r in hits.groupBy("lang", "bit").agg((F.sum("hits") / F.sum("texts")).alias("right")).toLocalIterator():
            model.votes[languages.index(r.lang), r.bit] = r.right
    return model


def _identify(model: LanguageModel) -> Callable[[Batches], Batches]:
    def run(batches: Batches) -> Batches:
        votes = model.votes / np.maximum(model.votes.sum(axis=1, keepdims=True), 1e-9)
        names = pa.array(model.languages, pa.string())
        for batch in batches:
            for a, b, buckets, first in _trigrams(batch["text"]):
                answers = _answers(model, buckets, first)
                loss = np.stack([np.logaddexp(0, -code * answers) @ vote for code, vote in zip(model.codewords, votes, strict=True)], axis=1)
                best = loss.argmin(axis=1)
                ranked = np.sort(loss, axis=1)
                lead = 1 - ranked[:, 0] / np.maximum(ranked[:, 1], 1e-9) if len(names) > 1 else np.ones(b - a)
                silent = batch["text"].slice(a, b - a).is_null().to_numpy(zero_copy_only=False)
                found = names.take(pa.array(best, mask=silent)).fill_null(UNKNOWN)
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(a, b - a), found, pa.array(np.where(silent, 0.0, lead))], names=["doc_id", "lang_pred", "score"])

    return run


def identify_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The language of every text, read as a whole.

    Returns, for every row: doc_id, lang_pred, score (from 0 to 1: how much less
    the nearest codeword is contradicted than the next) and ambiguous (a score
    below ``AMBIGUOUS``). A null text and one without a letter are ``und`` with
    score 0, and so is every text if the model knows no language. Ties go to the
    language first in the alphabet. Other columns are not read.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)) & F.lit(bool(model.languages))
    kind = docs.schema[id_col].dataType.simpleString()
    known = texts.withColumn("text", F.when(lettered, F.col("text")))
    if not model.languages:
        found = known.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    else:
        found = known.mapInArrow(_identify(model), f"doc_id {kind}, lang_pred string, score double")
    return found.withColumn("ambiguous", F.col("score") < AMBIGUOUS)
