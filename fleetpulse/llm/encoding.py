"""Encoding of text fragments with a public tokenizer, each distinct one once.

A corpus repeats most of its words. Each slice of texts is therefore reduced to
its distinct fragments first, and a bounded memory in each Python worker holds
those seen lately. New fragments are encoded together in one text, with a special
token between them, which costs much less than a call for each.
"""

from __future__ import annotations

import functools
import os

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

_REMEMBERED = 600_000  # fragments, in two halves of which the older is dropped
ENCODED_BYTES = 1 << 20  # texts encoded at a time


def read_tokenizer(path: str) -> str:
    """A tokenizer file's text, which tasks receive instead of the path."""
    with open(path, encoding="utf-8") as file:
        return file.read()


@functools.lru_cache(maxsize=4)
def fragment_encoder(tokenizer_json: str) -> FragmentEncoder:
    """This worker's encoder of a tokenizer, with what it remembers."""
    return FragmentEncoder(tokenizer_json)


class FragmentEncoder:
    """Encodes fragments that the tokenizer treats alike alone and in a text."""

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.recent: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}
        special = [(i, t.content) for i, t in self.tokenizer.get_added_tokens_decoder().items() if t.special and not (t.normalized or t.lstrip or t.rstrip or t.single_word)]
        self.between, self.separator = min(special, default=(None, ""))

    def encode(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of the fragments data[start:end], in order.

        ``first`` has the first fragment of each text and the number of all.
        Returns (ids as int32, position of each text's first id, and their number).
        """
        at = np.concatenate([[0], np.cumsum(ends - starts)])
        joined = data[np.arange(at[-1]) + np.repeat(starts - at[:-1], ends - starts)]
        fragments = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(at), pa.py_buffer(joined)]).dictionary_encode()
        encoded = self._encode_distinct(fragments.dictionary.to_pylist())
        ids = np.frombuffer(b"".join(encoded), dtype=np.int32)
        begins = np.concatenate([[0], np.cumsum(np.fromiter(map(len, encoded), dtype=np.int64, count=len(encoded)))]) // 4
        which = fragments.indices.to_numpy()
        sizes = np.diff(begins)[which]
        placed = np.concatenate([[0], np.cumsum(sizes)])
        return ids[np.arange(placed[-1]) + np.repeat(begins[which] - placed[:-1], sizes)], placed[first]

    def _encode_distinct(self, fragments: list[bytes]) -> list[bytes]:
        if len(self.recent) > _REMEMBERED // 2:
            self.older, self.recent = self.recent, {}
        found = [self.recent.get(x) or self.older.get(x) for x in fragments]
        new = [k for k, ids in enumerate(found) if ids is None]
        for k in range(0, len(new), 2_000):
            part = new[k : k + 2_000]
            for place, ids in zip(part, self._encode_new([fragments[x].decode() for x in part]), strict=True):
                found[place] = ids
        self.recent.update(zip(fragments, found, strict=True))
        return found

    def _encode_new(self, fragments: list[str]) -> list[bytes]:
        if self.separator:
            ids = np.array(self.tokenizer.encode_batch_fast([self.separator.join(fragments)], add_special_tokens=False)[0].ids, dtype=np.int32)
            cuts = np.flatnonzero(ids == self.between)
            if len(cuts) == len(fragments) - 1:  # else a fragment holds the separator itself
                raw = ids.tobytes()
                return [raw[a:b] for a, b in zip([0, *(4 * cuts + 4).tolist()], [*(4 * cuts).tolist(), len(raw)], strict=True)]
        return [np.array(x.ids, dtype=np.int32).tobytes() for x in self.tokenizer.encode_batch_fast(fragments, add_special_tokens=False)]
