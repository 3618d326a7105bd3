"""Groups of near-duplicate documents by min-max hashing.

A document's set is its distinct runs of five words, A-Z lower-cased; a text of
fewer words counts as one run. Two documents are linked if their sets' Jaccard
similarity reaches the threshold, and documents that links connect form a
group. Steps:

1. **Signatures.** Each permutation of the run hashes gives two signature
   values, the smallest and the largest hash, so 36 permutations do the work of
   72. Documents with equal sets become one class and go on as its smallest id.
2. **Candidates.** Three values of different permutations make a band. Classes
   that share a band and agree in half of their signature are candidates. With
   24 bands a pair at similarity 0.75 is missed with a probability of 2e-6, and
   less above it. Each bucket returns a spanning forest of its candidates, so
   what it returns is linear in its size. Connected candidates form a cluster.
3. **Exact links.** The texts of each cluster meet once, and their full sets are
   compared; a pair whose documents are already connected may be skipped, which
   changes no group. Again only a spanning forest is returned.

A bucket or cluster too large for one task is cut into blocks, and each pair of
blocks is a task of its own, so no link is lost and no task is unbounded.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.llm.graphs import connected_components
from fleetpulse.llm.tables import partitions, saved
from fleetpulse.llm.text import Words, mix, slices

RUN_WORDS = 5
THRESHOLD_PCT = 75
PERMUTATIONS = 36
BAND_VALUES = 3
BUCKET_ROWS = 20_000
CLUSTER_BYTES = 24 << 20
BROADCAST_GROUPS = 500_000

_SEEDS = mix(np.arange(1, 2 * PERMUTATIONS + 1, dtype=np.uint64))
_SKETCH = "doc_id long, text_key long, n_shingles long, set_a long, set_b long, signature binary, bands array<long>"


def near_duplicates(docs: DataFrame, threshold_pct: int = THRESHOLD_PCT, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The near-duplicate group of every document.

    Returns, for every row: doc_id, n_shingles (size of its set), component_id
    (the smallest id it is connected with, itself included) and kept (whether it
    is that one). Other columns are not read.

    A text without words has an empty set and no links. Rows that share an id
    are one document with several texts. A row without an id is in no group: its
    component_id is null and it is kept. Thresholds below 75 would need more
    bands for the same certainty.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).withColumn("text_key", F.xxhash64("text"))
    sketches = saved(rows.select("doc_id", "text_key", "text").mapInArrow(_sketch, _SKETCH), "sketches")
    same_set = ["n_shingles", "set_a", "set_b"]
    usable = sketches.where("n_shingles > 0 and doc_id is not null")
    classes = saved(
        usable.groupBy(*same_set).agg(
            F.min(F.struct("doc_id", "text_key")).alias("first"), F.first("signature").alias("signature"), F.first("bands").alias("bands")
        ),
        "classes",
    )
    clusters = connected_components(_candidates(classes))
    members = classes.select(F.col("first.doc_id").alias("node"), F.col("first.text_key").alias("text_key")).join(clusters, "node")
    links = _links(rows, members, threshold_pct)
    # Rows of one id with different texts connect the classes of these texts.
    placed = usable.join(classes.select(*same_set, F.col("first.doc_id").alias("node")), same_set).select("doc_id", "node")
    several = placed.groupBy("doc_id").agg(F.min("node").alias("b"), F.max("node").alias("last")).where("b != last")
    same_id = placed.join(several, "doc_id").select(F.col("node").alias("a"), "b")
    # Only classes are connected; their members, who may be many, join at the end.
    groups = connected_components(links.union(same_id.where("a != b")))
    labelled = classes.select(*same_set, F.col("first.doc_id").alias("node")).join(groups, "node", "left")
    labelled = labelled.select(*same_set, F.coalesce("component", "node").alias("component_id"))
    by_id = usable.join(labelled, same_set).groupBy("doc_id").agg(F.min("component_id").alias("component_id"))
    out = sketches.select("doc_id", "n_shingles").join(by_id, "doc_id", "left")
    component = F.coalesce("component_id", "doc_id")
    return out.select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))


def _sets(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The distinct run hashes of each text, sorted, and where each text's begin."""
    hashes, first, _ = words.windows(RUN_WORDS, whole=True)
    sets = []
    for a, b in zip(first[:-1], first[1:], strict=True):
        own = np.sort(hashes[a:b])
        sets.append(own[np.concatenate([[True], own[1:] != own[:-1]])] if b - a > 1 else own)
    return np.concatenate(sets), np.concatenate([[0], np.cumsum([len(x) for x in sets])])


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    n_bands = 2 * PERMUTATIONS // BAND_VALUES
    for batch in batches:
        for a, b, data, offsets in slices(batch["text"]):
            values, first = _sets(Words(data, offsets, lower=True))
            sizes = np.diff(first)
            full = sizes > 0
            at = first[:-1][full]
            ends = np.zeros((2, PERMUTATIONS, b - a), dtype=np.uint64)
            sums = np.zeros((2, b - a), dtype=np.uint64)
            if len(at):
                for k in range(PERMUTATIONS):
                    order = (values ^ _SEEDS[2 * k]) * (_SEEDS[2 * k + 1] | np.uint64(1))
                    ends[0, k, full] = np.minimum.reduceat(order, at)
                    ends[1, k, full] = np.maximum.reduceat(order, at)
                sums[0, full] = np.add.reduceat(values, at)
                sums[1, full] = np.add.reduceat(mix(values), at)
            signature = (mix(ends) & np.uint64(255)).astype(np.uint8).reshape(2 * PERMUTATIONS, b - a).T
            groups = ends.reshape(n_bands, BAND_VALUES, b - a)
            bands = np.arange(n_bands, dtype=np.uint64)[:, None]
            for k in range(BAND_VALUES):
                bands = mix(bands + groups[:, k])
            lists = pa.ListArray.from_arrays(pa.array(np.arange(b - a + 1) * n_bands, pa.int32()), pa.array(bands.T.reshape(-1).view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].slice(a, b - a), batch["text_key"].slice(a, b - a), pa.array(sizes, pa.int64()), *(pa.array(x.view(np.int64)) for x in sums)]
                + [pa.array([x.tobytes() for x in signature], pa.binary()), lists],
                names=["doc_id", "text_key", "n_shingles", "set_a", "set_b", "signature", "bands"],
            )


def _by_task(rows: DataFrame, weight: str, limit: int) -> DataFrame:
    """Add ``task``: equal for the rows of one ``group`` that one task compares.

    Groups heavier than the limit are cut into blocks by node, and each row goes
    to a task for every pair of blocks that holds its own. The table of heavy
    groups is broadcast while it has at most ``BROADCAST_GROUPS`` rows.
    """
    heavy = rows.groupBy("group").agg(F.sum(F.expr(weight)).alias("weight")).where(F.col("weight") > limit)
    heavy = saved(heavy.select("group", F.ceil(2 * F.col("weight") / limit).cast("int").alias("blocks")), "heavy-groups")
    if heavy.count() <= BROADCAST_GROUPS:
        heavy = F.broadcast(heavy)
    rows = rows.join(heavy, "group", "left").withColumn("block", F.pmod(F.xxhash64("node"), F.coalesce("blocks", F.lit(1))))
    others = F.explode(F.sequence(F.lit(0), F.coalesce("blocks", F.lit(1)) - 1))
    task = F.xxhash64("group", F.least("block", "other"), F.greatest("block", "other"))
    return rows.withColumn("other", others).withColumn("task", task).drop("group", "blocks", "block", "other")


def _candidates(classes: DataFrame) -> DataFrame:
    rows = classes.select(F.col("first.doc_id").alias("node"), "signature", F.explode("bands").alias("group"))
    rows = _by_task(rows, "1", BUCKET_ROWS)
    return rows.repartition(partitions(rows.sparkSession), "task").mapInArrow(_compare_signatures, "a long, b long")


def _forest(n: int, linked_with: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Links that connect what all links connect.

    ``linked_with(i, others)`` says which of the earlier items ``others`` item i
    is linked with. An item that is linked with the first of the largest group
    so far is compared only with items outside that group.
    """
    label = np.arange(n)
    links = []
    hub = 0
    for i in range(1, n):
        others = np.arange(i)
        if i > 64 and linked_with(i, np.array([hub]))[0]:
            links.append((i, hub))
            label[i] = label[hub]
            others = np.flatnonzero(label[:i] != label[hub])
        if len(others):
            near = others[linked_with(i, others)]
            groups, at = np.unique(label[near], return_index=True)
            links += [(i, int(near[k])) for k in at]
            if len(groups):
                label[: i + 1][np.isin(label[: i + 1], np.append(groups, label[i]))] = label[i]
        if i % 64 == 0:
            hub = int(np.flatnonzero(label[: i + 1] == np.bincount(label[: i + 1]).argmax())[0])
    return links


def _edges(pairs: list) -> pa.RecordBatch:
    a, b = np.concatenate(pairs, axis=1) if pairs else np.zeros((2, 0), dtype=np.int64)
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])


def _compare_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Candidate links inside each task's buckets."""
    held = [(b["task"].to_numpy(), b["node"].to_numpy(), np.frombuffer(b"".join(b["signature"].to_pylist()), dtype=np.uint8)) for b in batches if b.num_rows]
    if not held:
        return
    task, node, signature = (np.concatenate(x) for x in zip(*held, strict=True))
    signature = signature.reshape(len(node), 2 * PERMUTATIONS)
    order = np.lexsort((node, task))
    cuts = np.flatnonzero(np.concatenate([[True], np.diff(task[order]) != 0, [True]]))
    sizes = np.diff(cuts)
    a, b = order[cuts[:-1][sizes == 2]], order[cuts[:-1][sizes == 2] + 1]
    near = (signature[a] == signature[b]).sum(axis=1) >= PERMUTATIONS
    pairs = [np.stack([node[b[near]], node[a[near]]])]
    for start, size in zip(cuts[:-1][sizes > 2], sizes[sizes > 2], strict=True):
        rows = order[start : start + size]
        own = signature[rows]
        links = _forest(size, lambda i, others, own=own: (own[others] == own[i]).sum(axis=1) >= PERMUTATIONS)
        if links:
            pairs.append(node[rows[np.array(links).T]])
    yield _edges(pairs)


def _links(rows: DataFrame, members: DataFrame, threshold_pct: int) -> DataFrame:
    texts = rows.join(members.withColumnRenamed("node", "doc_id"), ["doc_id", "text_key"])
    texts = saved(texts.select(F.col("component").alias("group"), F.col("doc_id").alias("node"), "text"), "cluster-texts")
    texts = _by_task(texts, "octet_length(text)", CLUSTER_BYTES)
    return texts.repartition(partitions(rows.sparkSession), "task").mapInArrow(_compare_sets(threshold_pct), "a long, b long")


def _compare_sets(threshold_pct: int):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, node, sets = [], [], []
        for batch in batches:
            task.append(batch["task"].to_numpy())
            node.append(batch["node"].to_numpy())
            for _, _, data, offsets in slices(batch["text"]):
                values, first = _sets(Words(data, offsets, lower=True))
                sets += np.split(values, first[1:-1])
        if not sets:
            return
        task, node = np.concatenate(task), np.concatenate(node)
        order = np.lexsort((node, task))
        cuts = np.flatnonzero(np.concatenate([[True], np.diff(task[order]) != 0, [True]]))
        pairs = []
        for start, stop in zip(cuts[:-1], cuts[1:], strict=True):
            rows = order[start:stop]
            if len(rows) > 1 and (links := _set_links([sets[r] for r in rows], threshold_pct)):
                pairs.append(node[rows[np.array(links).T]])
        yield _edges(pairs)

    return compare


def _set_links(sets: list[np.ndarray], threshold_pct: int) -> list[tuple[int, int]]:
    _, codes = np.unique(np.concatenate(sets), return_inverse=True)
    sizes = np.array([len(x) for x in sets])
    first = np.concatenate([[0], np.cumsum(sizes)])
    marked = np.zeros(len(codes), dtype=bool)

    def linked_with(i: int, others: np.ndarray) -> np.ndarray:
        own = codes[first[i] : first[i + 1]]
        marked[own] = True
        if len(others) == i:
            common = np.add.reduceat(marked[codes[: first[i]]], first[:i], dtype=np.int64)
        else:
            common = np.array([np.count_nonzero(marked[codes[first[k] : first[k + 1]]]) for k in others])
        marked[own] = False
        return 100 * common >= threshold_pct * (sizes[i] + sizes[others] - common)

    return _forest(len(sets), linked_with)
