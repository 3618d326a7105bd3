"""Byte-pair encoding and decoding of whole documents by forced boundaries.

A byte-level tokenizer can never merge across a byte pair that occurs inside no
token of its vocabulary, so such a pair marks a certain cut. Texts are cut
there, the fragments are encoded on their own and their ids are joined. A cut is
used only where the tokenizer's splitting pattern cannot tell the difference
either: before white space that follows another character, and between two
ASCII letters.
"""

from __future__ import annotations

import functools
import json
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.llm.encoding import ENCODED_BYTES, fragment_encoder, read_tokenizer
from fleetpulse.llm.text import slices


def _byte_of_letter() -> dict[str, int]:
    """Byte-level vocabularies write bytes as letters: printable ones as themselves, the rest in order from U+0100."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(rest)}


@functools.lru_cache(maxsize=4)
def _vocabulary(tokenizer_json: str) -> tuple[list[bytes], frozenset[int]]:
    """The bytes of every id, and the ids of added tokens."""
    model = json.loads(tokenizer_json)
    letters = _byte_of_letter()
    by_id = {i: bytes(letters[c] for c in token) for token, i in model["model"]["vocab"].items()}
    added = {x["id"]: x["content"].encode() for x in model["added_tokens"]}
    by_id |= added
    return [by_id.get(i, b"") for i in range(max(by_id) + 1)], frozenset(added)


@functools.lru_cache(maxsize=4)
def forced_boundaries(tokenizer_json: str) -> np.ndarray:
    """For each pair of bytes, 256 * left + right, whether a text may be cut between them."""
    inside = np.zeros(65536, dtype=bool)
    for token in _vocabulary(tokenizer_json)[0]:
        values = np.frombuffer(token, dtype=np.uint8).astype(np.int64)
        inside[256 * values[:-1] + values[1:]] = True
    space = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
    letter = np.isin(np.arange(256) | 32, np.arange(97, 123)) & (np.arange(256) < 128)
    usable = (~space[:, None] & space[None, :]) | (letter[:, None] & letter[None, :])
    return ~inside & usable.reshape(-1)


Batches = Iterator[pa.RecordBatch]


def _encoding(tokenizer: str) -> Callable[[Batches], Batches]:
    """Batches of doc_id and text to batches of doc_id and ids."""

    def run(batches: Batches) -> Batches:
        encoder, cuts = fragment_encoder(tokenizer), forced_boundaries(tokenizer)
        for batch in batches:
            for a, b, data, offsets in slices(batch["text"], ENCODED_BYTES):
                begins = np.zeros(len(data), dtype=bool)
                begins[1:] = cuts[data[:-1].astype(np.int32) * 256 + data[1:]]
                begins[offsets[:-1]] = True
                begins[offsets[1:] - 1] = True  # the line feed put after each text
                starts = np.flatnonzero(begins)
                ends = np.append(starts[1:], len(data))
                own = np.ones(len(starts), dtype=bool)
                own[np.searchsorted(starts, offsets[1:] - 1)] = False
                starts, ends = starts[own], ends[own]
                ids, first = encoder.encode(data, starts, ends, np.searchsorted(starts, offsets))
                lists = pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(ids))
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(a, b - a), lists], names=["doc_id", "ids"])

    return run


def _decoding(tokenizer: str) -> Callable[[Batches], Batches]:
    """Batches with ids to the same batches with their text."""

    def run(batches: Batches) -> Batches:
        vocabulary, _ = _vocabulary(tokenizer)
        known = [*vocabulary, b""]
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                first = part["ids"].offsets.to_numpy()
                cuts = first - first[0]
                ids = part["ids"].values.slice(first[0], cuts[-1]).fill_null(-1).to_numpy(zero_copy_only=False)
                ids = np.where((ids >= 0) & (ids < len(vocabulary)), ids, len(vocabulary)).tolist()
                pieces = list(map(known.__getitem__, ids))
                texts = [b"".join(pieces[a:b]).decode(errors="replace") for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], names=[*part.schema.names, "text"])

    return run


def _texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))


def encode(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every text, as the tokenizer file gives them without added special tokens.

    Returns, for every row: doc_id, ids (array of int). Other columns are not
    read. A null or empty text has no ids. The string of a special token inside
    a text becomes that token, as in the tokenizers library.
    """
    return _texts(docs, id_col, text_col).mapInArrow(_encoding(read_tokenizer(tokenizer_path)), "doc_id long, ids array<int>")


def decode(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``text``, decoded from ``ids`` with special tokens kept.

    Null ids decode to an empty text, ids outside the vocabulary to nothing, and
    bytes that are no UTF-8 to U+FFFD. Other columns are kept; one named text is
    replaced.
    """
    encoded = encoded.drop("text")
    kinds = ", ".join(f"`{x.name}` {x.dataType.simpleString()}" for x in encoded.schema)
    return encoded.mapInArrow(_decoding(read_tokenizer(tokenizer_path)), f"{kinds}, text string")


def encode_and_decode(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``decode`` of ``encode``: doc_id, ids and the text decoded from them.

    Both run in one Python worker, so the ids do not travel to a second one, and
    half as many workers hold a tokenizer.
    """
    tokenizer = read_tokenizer(tokenizer_path)
    encoding, decoding = _encoding(tokenizer), _decoding(tokenizer)
    return _texts(docs, id_col, text_col).mapInArrow(lambda batches: decoding(encoding(batches)), "doc_id long, ids array<int>, text string")
