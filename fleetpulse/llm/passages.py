"""Removal of passages that an earlier document already holds.

Every run of ``window`` consecutive words of a document gets a Rabin-Karp
hash. A run is repeated if the same words also start in a document with a
smaller id; every word that a repeated run covers is removed, so neighbouring
runs merge into maximal intervals. Runs are judged on the input texts, never on
what an earlier removal left.

Three passes, none of which gathers the occurrences of one passage:

1. Each task hashes its documents. Where a run occurs in several of them, all
   but the smallest id are settled on the spot, so a passage that a third of all
   documents share sends one occurrence a task to the shuffle.
2. The occurrences left meet by hash range, and those that are not in the
   smallest document are marked.
3. The marks meet their documents by id, and the covered words go.

Hashes have 64 bits and are not compared with the words again: among n runs a
false match has a probability of about n*n / 2**65.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.llm.tables import partitions
from fleetpulse.llm.text import Words, pack, slices, unpack

WINDOW = 13
_RUNS_AT_ONCE = 2_000_000
_LAST_ID = np.iinfo(np.int64).max
_MARKS = "part int, docs binary, keys binary, places binary, counts binary, positions binary, hashes binary"


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Documents without the words of passages that a smaller id also holds.

    Returns, for every row: doc_id, n_words (before), n_removed, text (the kept
    words joined by one space). Other columns are not read.

    A null text has no words. Rows that share an id are not "smaller" than each
    other, so they keep what they share. A null id counts as larger than all.
    """
    parts = partitions(docs.sparkSession)
    rows = docs.select(
        F.col(id_col).cast("long").alias("doc_id"),
        F.col(text_col).alias("text"),
        F.xxhash64(F.col(text_col)).alias("key"),
        F.pmod(F.xxhash64(F.col(id_col)), F.lit(parts)).cast("int").alias("place"),
    )
    found = rows.mapInArrow(_scan(window, parts), _MARKS)
    marks = found.repartitionById(parts, "part").mapInArrow(_settle, _MARKS)
    marks = marks.select(F.col("part").alias("place"), "docs", "keys", "counts", "positions")
    both = marks.unionByName(rows, allowMissingColumns=True).repartitionById(parts, "place")
    return both.sortWithinPartitions(F.col("docs").isNull()).mapInArrow(_remove(window), "doc_id long, n_words long, n_removed long, text string")


def _ids(column: pa.Array) -> np.ndarray:
    return column.fill_null(_LAST_ID).to_numpy(zero_copy_only=False)


def _short(keys: np.ndarray) -> np.ndarray:
    # Tells rows of one id apart by their text.
    return keys.astype(np.uint64).astype(np.uint32)


def _repeated(hashes: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Which occurrences have the same hash as one in a smaller document."""
    order = np.argsort(hashes)
    ordered = hashes[order]
    new = np.concatenate([[True], ordered[1:] != ordered[:-1]])
    by_hash = docs[order]
    least = np.minimum.reduceat(by_hash, np.flatnonzero(new))[np.cumsum(new) - 1]
    out = np.empty(len(hashes), dtype=bool)
    out[order] = by_hash > least
    return out


def _records(part: np.ndarray, rows: np.ndarray, positions: np.ndarray, table: dict, hashes: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    """Occurrences as one packed record for each part; rows index the documents in ``table``."""
    if not len(part):
        return
    order = np.argsort(part.astype(np.uint16) if part.max() < 65536 else part, kind="stable")
    part, rows, positions = part[order], rows[order], positions[order]
    hashes = None if hashes is None else hashes[order]
    cuts = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1], [True]]))
    out = []
    for a, b in zip(cuts[:-1], cuts[1:], strict=True):
        firsts = np.flatnonzero(np.concatenate([[True], rows[a + 1 : b] != rows[a : b - 1]]))
        own = rows[a:b][firsts]
        counts = np.diff(np.append(firsts, b - a)).astype(np.uint32)
        out.append(
            {"part": int(part[a]), "docs": pack(table["docs"][own]), "keys": pack(table["keys"][own]), "places": pack(table["places"][own])}
            | {"counts": pack(counts), "positions": pack(positions[a:b]), "hashes": None if hashes is None else hashes[a:b].tobytes()}
        )
        if len(out) == 64 or b == len(part):
            yield pa.RecordBatch.from_pylist(out, schema=_SCHEMA)
            out = []


_SCHEMA = pa.schema([("part", pa.int32())] + [(n, pa.binary()) for n in ("docs", "keys", "places", "counts", "positions", "hashes")])


def _scan(window: int, parts: int):
    def flush(held: list) -> Iterator[pa.RecordBatch]:
        hashes, counts, positions, docs, keys, places = (np.concatenate(x) for x in zip(*held, strict=True))
        if not len(hashes):
            return
        rows = np.repeat(np.arange(len(docs)), counts)
        table = {"docs": docs, "keys": keys, "places": places}
        again = _repeated(hashes, docs[rows])
        yield from _records(places[rows[again]], rows[again], positions[again], table, None)
        first = ~again
        part = ((hashes[first] >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
        yield from _records(part.astype(np.int64), rows[first], positions[first], table, hashes[first])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, runs = [], 0
        for batch in batches:
            docs, keys = _ids(batch["doc_id"]), _short(batch["key"].to_numpy())
            places = batch["place"].to_numpy()
            for a, b, data, offsets in slices(batch["text"]):
                hashes, first, position = Words(data, offsets).windows(window)
                held.append((hashes, np.diff(first), position.astype(np.uint32), docs[a:b], keys[a:b], places[a:b]))
                runs += len(hashes)
                if runs >= _RUNS_AT_ONCE:
                    yield from flush(held)
                    held, runs = [], 0
        if held:
            yield from flush(held)

    return scan


def _settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held = []
    for batch in batches:
        settled = batch["hashes"].is_null()
        yield batch.filter(settled)
        for row in batch.filter(pa.compute.invert(settled)).to_pylist():
            kinds = {"hashes": None, "counts": np.uint32, "positions": np.uint32, "docs": np.int64, "keys": np.uint32, "places": np.int32}
            held.append([np.frombuffer(row[k], dtype=np.uint64) if t is None else unpack(row[k], t) for k, t in kinds.items()])
    if held:
        hashes, counts, positions, docs, keys, places = (np.concatenate(x) for x in zip(*held, strict=True))
        del held
        rows = np.repeat(np.arange(len(docs)), counts)
        again = _repeated(hashes, docs[rows])
        rows = rows[again]
        yield from _records(places[rows], rows, positions[again], {"docs": docs, "keys": keys, "places": places}, None)


def _remove(window: int):
    def marked(held: list) -> tuple[dict, np.ndarray]:
        """Where each document's marks lie in one array of positions."""
        if not held:
            return {}, np.zeros(0, dtype=np.uint32)
        docs, keys, counts, positions = (np.concatenate(x) for x in zip(*held, strict=True))
        order = np.lexsort((np.repeat(keys, counts), np.repeat(docs, counts)))
        docs, keys = np.repeat(docs, counts)[order], np.repeat(keys, counts)[order]
        cuts = np.flatnonzero(np.concatenate([[True], (docs[1:] != docs[:-1]) | (keys[1:] != keys[:-1]), [True]]))
        names = zip(docs[cuts[:-1]].tolist(), keys[cuts[:-1]].tolist(), strict=True)
        return dict(zip(names, zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True), strict=True)), positions[order]

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list = []
        spans = None
        for batch in batches:
            is_mark = batch["docs"].is_valid()
            for row in batch.filter(is_mark).to_pylist():
                kinds = {"docs": np.int64, "keys": np.uint32, "counts": np.uint32, "positions": np.uint32}
                held.append([unpack(row[k], t) for k, t in kinds.items()])
            batch = batch.filter(pa.compute.invert(is_mark))
            if not batch.num_rows:
                continue
            if spans is None:  # marks come before documents
                spans, positions = marked(held)
                held = []
            names = list(zip(_ids(batch["doc_id"]).tolist(), _short(batch["key"].to_numpy()).tolist(), strict=True))
            for a, b, data, offsets in slices(batch["text"]):
                words = Words(data, offsets)
                starts = np.zeros(len(words.starts) + window, dtype=np.int32)
                for first, name in zip(words.first, names[a:b], strict=False):
                    if name in spans:
                        low, high = spans[name]
                        starts[window + first + positions[low:high]] = 1
                seen = np.cumsum(starts)
                covered = seen[window:] > seen[:-window]
                before = np.concatenate([[0], np.cumsum(covered)])[words.first]
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(a, b - a), pa.array(words.counts, pa.int64()), pa.array(np.diff(before), pa.int64()), words.join(~covered)],
                    names=["doc_id", "n_words", "n_removed", "text"],
                )

    return remove
