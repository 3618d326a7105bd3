"""Binary token files: Huffman-coded ids of whole documents in id order.

One code serves a whole data set; its lengths come from the global counts of all
ids. A file holds documents in ascending order:

    8 bytes   the mark ``FPTOK002``
    4 x 8     little-endian counts: vocabulary size, documents, checkpoints, bytes of codes
    sections  code length of each id (1 byte each); document ids (int64);
              whether each document has an id (1 byte); ids per document (int64);
              checkpoints (int64); codes

Each document starts at a whole byte. A checkpoint is the bit offset of every
512th id of a document, its first included, so a reader can start at any of them
and decode the blocks between them independently.

Files are written under fresh names, and the list of files is a table that is
committed after them, so a task that runs twice leaves a stray file but never a
wrong or double document.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.llm.encoding import fragment_encoder, read_tokenizer
from fleetpulse.llm.huffman import BLOCK, Code, code_lengths
from fleetpulse.llm.tables import partitions, saved
from fleetpulse.llm.text import Words, slices
from fleetpulse.sources.stores import work_dir

MARK = b"FPTOK002"
FILE_BYTES = 16 << 20
_IDS_AT_ONCE = 1 << 21
_TEXT_BYTES = 4 << 20  # encoded at a time
_CODED = "doc_id long, n_tokens long, codes binary, checkpoints binary"
_FILES = "part int, seq int, path string, n_docs long, n_tokens long"


# A split rule of tokenizers in which letters, single digits and other characters
# never share a token, except after an apostrophe.
_APART = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# ASCII characters by kind; 0 for those beside which a word is never cut: white
# space, the apostrophe, and the bar of special tokens.
_KIND = np.zeros(256, dtype=np.uint8)
_KIND[33:127] = 3
_KIND[48:58] = 2
_KIND[65:91] = _KIND[97:123] = 1
_KIND[[39, 124]] = 0


def _keeps_kinds_apart(tokenizer: str) -> bool:
    """Whether a tokenizer ignores case and splits by ``_APART``."""
    rules = json.loads(tokenizer)
    normalizers = (rules["normalizer"] or {}).get("normalizers", [])
    splits = (rules["pre_tokenizer"] or {}).get("pretokenizers", [{}])
    return {"type": "Lowercase"} in normalizers and splits[0].get("pattern") == {"Regex": _APART}


def _fragments(data: np.ndarray, words: Words, apart: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes, starts and ends of runs that are encoded alike alone and in the text.

    These are words; if the tokenizer keeps kinds of characters ``apart``, their
    parts in lower case, of which there are far fewer distinct ones.
    """
    if not apart:
        return data, words.starts, words.ends
    kind = _KIND[data]
    cuts = 1 + np.flatnonzero((kind[:-1] > 0) & (kind[1:] > 0) & ((kind[:-1] != kind[1:]) | (kind[1:] == 2)))
    if b"<|" not in data.tobytes():  # the case of special tokens counts
        data = np.where((data >= 65) & (data < 91), data + 32, data).astype(np.uint8)
    return data, np.sort(np.concatenate([words.starts, cuts])), np.sort(np.concatenate([words.ends, cuts]))


def tokenize(docs: DataFrame, tokenizer_path: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Ids of every text with ``end_id`` appended: doc_id, ids (little-endian unsigned 32-bit integers).

    For tokenizers that drop white space, so that words are encoded alike alone
    and in a text. A null text gives the end id only. Other columns are not read.
    """
    tokenizer = read_tokenizer(tokenizer_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, apart = fragment_encoder(tokenizer), _keeps_kinds_apart(tokenizer)
        for batch in batches:
            for a, b, data, offsets in slices(batch["text"], _TEXT_BYTES):
                data, starts, ends = _fragments(data, Words(data, offsets), apart)
                ids, first = encoder.encode(data, starts, ends, np.searchsorted(starts, offsets))
                ids, first = np.insert(ids, first[1:], end_id), first + np.arange(len(first))
                packed = pa.Array.from_buffers(pa.binary(), b - a, [None, pa.py_buffer((4 * first).astype(np.int32)), pa.py_buffer(ids.astype("<u4"))])
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(a, b - a), packed], names=["doc_id", "ids"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(run, "doc_id long, ids binary")


def _chunks(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Packed ids of some rows at a time: first row, row after the last, ids, where each row's begin."""
    ends = np.frombuffer(column.buffers()[1], dtype=np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64) // 4
    ids = np.frombuffer(column.buffers()[2], dtype="<u4") if ends[-1] > 0 else np.zeros(0, dtype=np.uint32)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(ends, ends[row] + _IDS_AT_ONCE, side="right")) - 1)
        yield row, stop, ids[ends[row] : ends[stop]], ends[row : stop + 1] - ends[row]
        row = stop


def write_token_files(tokens: DataFrame, folder: str | None = None) -> DataFrame:
    """Write ``tokens`` (doc_id, ids as ``tokenize`` gives them) to files in ascending id order.

    Rows of one id follow each other in the order of their codes; a null id comes
    first. Returns the list of files. ``tokens`` is read three times and should be
    a stored table. Without a folder, a new one is made in the checkpoint folder.
    """
    spark = tokens.sparkSession
    folder = folder or work_dir(spark, "token-files")
    counted = tokens.select("ids").mapInArrow(_count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(int(counted["id"].max()) + 1 if len(counted) else 1, dtype=np.int64)  # as long as the vocabulary
    counts[counted["id"]] = counted["n"]
    lengths = code_lengths(counts, limit=min(24, max(8, int(np.count_nonzero(counts)).bit_length() + 1)))
    coded = tokens.mapInArrow(_encode(lengths), _CODED)
    ordered = coded.repartitionByRange(partitions(spark), "doc_id").sortWithinPartitions("doc_id", "codes")
    return saved(ordered.mapInArrow(_write(lengths, folder), _FILES), "token-file-list")


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(0, dtype=np.int64)
    for batch in batches:
        for _, _, ids, _ in _chunks(batch["ids"]):
            counts = np.bincount(ids, minlength=len(total))
            counts[: len(total)] += total
            total = counts
    used = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(total[used], pa.int64())], names=["id", "n"])


def _encode(lengths: np.ndarray):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = Code(lengths)
        for batch in batches:
            for a, b, ids, first in _chunks(batch["ids"]):
                data, at, bit = code.encode(ids, first)
                counts = np.diff(first)
                codes, checkpoints = [], []
                for k in range(b - a):
                    codes.append(data[at[k] : at[k + 1]])
                    checkpoints.append((bit[first[k] : first[k + 1] : BLOCK] - 8 * at[k]).tobytes())
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(a, b - a), pa.array(counts, pa.int64()), pa.array(codes, pa.binary()), pa.array(checkpoints, pa.binary())],
                    names=["doc_id", "n_tokens", "codes", "checkpoints"],
                )

    return encode


def _write(lengths: np.ndarray, folder: str):
    def put(rows: list[dict], part: int, seq: int) -> pa.RecordBatch:
        at = np.cumsum([0] + [len(r["codes"]) for r in rows])
        docs = np.array([r["doc_id"] or 0 for r in rows], dtype="<i8")
        given = np.array([r["doc_id"] is not None for r in rows])
        counts = np.array([r["n_tokens"] for r in rows], dtype="<i8")
        checkpoints = np.concatenate([np.frombuffer(r["checkpoints"], dtype=np.int64) + 8 * k for r, k in zip(rows, at, strict=False)])
        store, path = fs.FileSystem.from_uri(folder)
        store.create_dir(path)
        name = f"tokens-{part:06d}-{seq:04d}-{uuid.uuid4().hex[:12]}.bin"
        with store.open_output_stream(f"{path}/{name}", compression=None) as file:
            file.write(MARK + np.array([len(lengths), len(rows), len(checkpoints), at[-1]], dtype="<i8").tobytes() + lengths.tobytes())
            file.write(docs.tobytes() + given.tobytes() + counts.tobytes() + checkpoints.astype("<i8").tobytes())
            for r in rows:
                file.write(r["codes"])
        row = {"part": part, "seq": seq, "path": f"{folder}/{name}", "n_docs": len(rows), "n_tokens": int(counts.sum())}
        return pa.RecordBatch.from_pylist([row], schema=pa.schema([("part", pa.int32()), ("seq", pa.int32()), ("path", pa.string()), ("n_docs", pa.int64()), ("n_tokens", pa.int64())]))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, seq, rows, size = TaskContext.get().partitionId(), 0, [], 0
        for batch in batches:
            for row in batch.to_pylist():
                rows.append(row)
                size += len(row["codes"])
                if size >= FILE_BYTES:
                    yield put(rows, part, seq)
                    seq, rows, size = seq + 1, [], 0
        if rows:
            yield put(rows, part, seq)

    return write


def read_token_files(files: DataFrame) -> DataFrame:
    """Documents of the listed files: doc_id, start (ids before it in all files), ids.

    ``ids`` holds little-endian unsigned 32-bit integers, as written.
    """
    parts = partitions(files.sparkSession)
    order = Window.orderBy("part", "seq")  # one row for each file
    before = F.coalesce(F.sum("n_tokens").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    listed = files.select("path", before.alias("start"), F.pmod(F.row_number().over(order), F.lit(parts)).alias("task"))
    return listed.repartitionById(parts, "task").mapInArrow(_read, "doc_id long, start long, ids binary")


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for row in (r for batch in batches for r in batch.to_pylist()):
        store, path = fs.FileSystem.from_uri(row["path"])
        with store.open_input_file(path) as file:
            if file.read(8) != MARK:
                raise ValueError(f"{row['path']} is no token file")
            n_ids, n_docs, n_checkpoints, _ = np.frombuffer(file.read(32), dtype="<i8").tolist()
            code = Code(np.frombuffer(file.read(n_ids), dtype=np.uint8))
            docs, given = np.frombuffer(file.read(8 * n_docs), dtype="<i8"), np.frombuffer(file.read(n_docs), dtype=bool)
            counts, bits = (np.frombuffer(file.read(8 * n), dtype="<i8") for n in (n_docs, n_checkpoints))
            codes_at, end = file.tell(), file.size()
            blocks = -(-counts // BLOCK)
            first_block = np.concatenate([[0], np.cumsum(blocks)])
            first_id = np.concatenate([[0], np.cumsum(counts)])
            a = 0
            while a < n_docs:
                b = max(a + 1, int(np.searchsorted(first_id, first_id[a] + _IDS_AT_ONCE, side="right")) - 1)
                own = bits[first_block[a] : first_block[b]]
                low = int(own[0]) // 8
                high = int(bits[first_block[b]]) // 8 if b < n_docs else end - codes_at
                file.seek(codes_at + low)
                sizes = np.full(len(own), BLOCK)
                sizes[np.cumsum(blocks[a:b]) - 1] = counts[a:b] - BLOCK * (blocks[a:b] - 1)
                ids = code.decode(file.read(high - low), own - 8 * low, sizes)
                cuts = first_id[a : b + 1] - first_id[a]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(docs[a:b], pa.int64(), mask=~given[a:b]),
                        pa.array(row["start"] + first_id[a:b], pa.int64()),
                        pa.Array.from_buffers(pa.binary(), b - a, [None, pa.py_buffer((4 * cuts).astype(np.int32)), pa.py_buffer(ids.astype("<u4"))]),
                    ],
                    names=["doc_id", "start", "ids"],
                )
                a = b


def stored_tokens(docs: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    """Tokenize documents, write them to token files and read these back."""
    return read_token_files(write_token_files(saved(tokenize(docs, tokenizer_path, end_id), "tokens")))
