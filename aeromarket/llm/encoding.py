"""Encoding columns of text with the tokenizers library, once per distinct piece of text."""

from __future__ import annotations

import json
from collections.abc import Callable
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash

from aeromarket.llm.text import Split, per_text

#: Pieces whose ids a Python worker remembers between batches.
REMEMBERED = 1 << 21


@lru_cache(maxsize=4)
def library_tokenizer(definition: str):
    """The tokenizer that a tokenizer.json text defines, once per Python worker."""
    from tokenizers import Tokenizer

    return Tokenizer.from_str(definition)


@lru_cache(maxsize=4)
def added_strings(definition: str) -> tuple[bytes, ...]:
    """Strings that the tokenizer takes for added tokens wherever they stand in a text."""
    return tuple(token["content"].encode() for token in json.loads(definition)["added_tokens"])


class PieceEncoder:
    """Ids of pieces of text, remembered by the pieces' 128-bit hashes.

    ``encode`` gives the ids for a list of distinct strings, and may give marks for them. A full
    memory is emptied, which costs time but changes no result.
    """

    def __init__(self, encode: Callable[[list[str]], tuple[list[list[int]], list[bool]]], remembered: int = REMEMBERED) -> None:
        self.encode, self.remembered = encode, remembered
        self.clear()

    def clear(self) -> None:
        self.keys = np.zeros((0, 2), np.uint64)
        self.starts, self.lengths, self.marks = np.zeros(0, np.int64), np.zeros(0, np.int32), np.zeros(0, bool)
        self.ids = np.zeros(0, np.uint32)

    def places(self, keys: np.ndarray) -> np.ndarray:
        """Where the keys are remembered; -1 for others."""
        if not len(self.keys):
            return np.full(len(keys), -1)
        at = np.minimum(np.searchsorted(self.keys[:, 0], keys[:, 0]), len(self.keys) - 1)
        return np.where((self.keys[at] == keys).all(axis=1), at, -1)

    def learn(self, keys: np.ndarray, pieces: list[str]) -> None:
        """Encode new pieces and put them in their place."""
        found, marks = self.encode(pieces)
        lengths = np.fromiter(map(len, found), np.int32, len(found))
        starts = len(self.ids) + np.cumsum(lengths, dtype=np.int64) - lengths
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(found), np.uint32, int(lengths.sum()))])
        keys = np.concatenate([self.keys, keys])
        order = np.argsort(keys[:, 0], kind="stable")
        self.keys = keys[order]
        self.starts = np.concatenate([self.starts, starts])[order]
        self.lengths = np.concatenate([self.lengths, lengths])[order]
        self.marks = np.concatenate([self.marks, np.array(marks, bool)])[order]

    def __call__(self, split: Split) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ids of all texts in a row, their bounds by text, and each text's number of marks."""
        content = split.words.cast(pa.binary()).to_pylist()
        keys = np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, content)), np.uint64).reshape(-1, 2)
        if len(self.keys) + len(keys) > self.remembered:
            self.clear()
        new = np.flatnonzero(self.places(keys) < 0)
        if len(new):
            self.learn(keys[new], split.words.take(pa.array(new)).to_pylist())
        at = self.places(keys)[split.codes]
        ids, bounds = gathered(self.ids, self.starts[at], self.lengths[at], split.bounds)
        return ids, bounds, per_text(self.marks[at].astype(np.int64), split.bounds)


def gathered(flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``lengths`` values of ``flat`` from each of ``starts`` in a row, and the texts' bounds in it."""
    after = np.concatenate([np.zeros(1, np.int64), np.cumsum(lengths, dtype=np.int64)])
    at = np.repeat(starts - after[:-1], lengths)
    at += np.arange(len(at))
    return flat[at], after[bounds]


def list_array(values: np.ndarray, bounds: np.ndarray) -> pa.ListArray:
    """One list of ints for each text."""
    return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(values.astype(np.int32, copy=False)))


@lru_cache(maxsize=4)
def json_encoder(definition: str) -> PieceEncoder:
    """The worker's encoder for a tokenizer.json text, without added special tokens."""
    tokenizer = library_tokenizer(definition)

    def encode(pieces: list[str]) -> tuple[list[list[int]], list[bool]]:
        return [e.ids for e in tokenizer.encode_batch_fast(pieces, add_special_tokens=False)], [False] * len(pieces)

    return PieceEncoder(encode)
