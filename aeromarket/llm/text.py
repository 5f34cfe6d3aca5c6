"""Splitting whole columns of text into tokens with vectorised byte operations.

Tasks get their texts as Arrow string arrays: one buffer of UTF-8 bytes and one of
offsets. A class of bytes decides where tokens start and end, for all texts of a batch at
once, and Arrow's dictionary encoding then finds the distinct tokens, so work in Python is
done once per distinct token and not once per token.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

#: Bytes of text that a task splits at a time; a longer text is split alone, and whole.
SLICE_BYTES = 8 << 20
#: The same for work that gains nothing from more texts at a time, so that it takes less memory.
SMALL_SLICE = 2 << 20

WHITE_SPACE = b"\t\n\v\f\r "


def byte_class(members: bytes) -> np.ndarray:
    """A table that is True at the given byte values."""
    table = np.zeros(256, bool)
    table[list(members)] = True
    return table


#: Words are runs of anything but ASCII white space.
SPACED = ~byte_class(WHITE_SPACE)
#: Words are runs of digits, letters and all characters beyond ASCII (text in lower case).
LETTERS = byte_class(b"0123456789abcdefghijklmnopqrstuvwxyz" + bytes(range(128, 256)))
ASCII_LETTERS = byte_class(bytes(c for c in range(128) if chr(c).isalpha()))
SIGNS = byte_class(bytes(c for c in range(33, 127) if not chr(c).isalpha()))
#: Characters beyond ASCII that count as white space, as UTF-8.
WIDE_SPACES = [chr(c).encode() for c in range(128, 0x3001) if chr(c).isspace()]


class Split(NamedTuple):
    """Tokens of a column of texts: those of text i are codes[bounds[i]:bounds[i + 1]]."""

    codes: np.ndarray
    words: pa.StringArray
    bounds: np.ndarray


def release_memory() -> None:
    """Give freed memory back to the system, as the process may wait long or go on to other work."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # where the C library has it
    if trim:
        trim(0)


def sliced(batches: Iterable[pa.RecordBatch], column: str = "text", size: int | None = None) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``size`` (SLICE_BYTES) bytes of text; nulls in ``column`` become empty."""
    for batch in batches:
        at = batch.schema.get_field_index(column)
        texts = pc.fill_null(batch.column(at).cast(pa.string()), "")
        batch = batch.set_column(at, column, texts)
        ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + (size or SLICE_BYTES), side="right")))
            yield batch.slice(start, stop - start)
            start = stop
    release_memory()


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Offsets, from 0, and bytes of a string array without nulls."""
    _, offsets, data = texts.buffers()
    if not len(texts) or offsets is None:
        return np.zeros(len(texts) + 1, np.int32), np.zeros(0, np.uint8)
    offsets = np.frombuffer(offsets, np.int32)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return offsets - offsets[0], data[offsets[0] : offsets[-1]]


def strings(cuts: np.ndarray, data: np.ndarray) -> pa.StringArray:
    """The pieces of ``data`` between consecutive ``cuts``."""
    offsets = pa.py_buffer(np.ascontiguousarray(cuts, np.int32))
    return pa.StringArray.from_buffers(len(cuts) - 1, offsets, pa.py_buffer(np.ascontiguousarray(data)))


def _distinct(tokens: pa.StringArray, bounds: np.ndarray) -> Split:
    coded = tokens.dictionary_encode()
    return Split(coded.indices.to_numpy(zero_copy_only=False), coded.dictionary, bounds)


def words(texts: pa.Array, inside: np.ndarray) -> Split:
    """Maximal runs of the bytes in ``inside``."""
    offsets, data = utf8(texts)
    if not len(data):
        return Split(np.zeros(0, np.int32), pa.array([], pa.string()), np.zeros(len(texts) + 1, np.int64))
    kind = inside[data]
    edge = np.empty(len(data), bool)
    np.not_equal(kind[1:], kind[:-1], out=edge[1:])
    edge[offsets[:-1][offsets[1:] > offsets[:-1]]] = True
    cuts = np.flatnonzero(edge)
    is_word = kind[cuts]
    runs = strings(np.append(cuts, len(data)), data)
    bounds = np.searchsorted(cuts[is_word], offsets)
    return _distinct(runs.filter(pa.array(is_word)), bounds)


def pieces(texts: pa.Array, spaces: bytes = WHITE_SPACE, after_words: bool = False, whole: Iterable[bytes] = ()) -> Split:
    """Words with the white space before them; together they are the whole text.

    A tokenizer that never joins a word to white space after it gives the same tokens for
    the pieces one by one as for the text. A text is not cut within white space, also
    where some of it lies beyond ASCII. With ``after_words`` it is also cut between a
    letter and an ASCII digit or sign, where tokenizers that treat letters apart cut too;
    signs stay with what follows, as in "'s". Strings in ``whole`` are never cut.
    """
    offsets, data = utf8(texts)
    if not len(data):
        return Split(np.zeros(0, np.int32), pa.array([], pa.string()), np.zeros(len(texts) + 1, np.int64))
    space = byte_class(spaces)[data]
    edge = space.copy()
    edge[1:] &= ~space[:-1]
    cuts = np.flatnonzero(edge)
    wide = np.flatnonzero((cuts > 2) & (data[cuts - 1] > 127))
    for mark in WIDE_SPACES:
        before = [data[cuts[wide] - len(mark) + i] == byte for i, byte in enumerate(mark)]
        edge[cuts[wide[np.logical_and.reduce(before)]]] = False
    if after_words:
        letter = ASCII_LETTERS[data]
        letter[1:] |= (data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7) & (data[1:] > 127)
        edge[1:] |= letter[:-1] & SIGNS[data[1:]]
    content = data.tobytes() if whole else b""
    for string in whole:
        at = content.find(string)
        while at >= 0:
            edge[at + 1 : at + len(string)] = False
            at = content.find(string, at + len(string))
    edge[offsets[:-1][offsets[1:] > offsets[:-1]]] = True
    cuts = np.flatnonzero(edge)
    return _distinct(strings(np.append(cuts, len(data)), data), np.searchsorted(cuts, offsets))


def per_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of the tokens' values for each text."""
    total = np.concatenate([np.zeros(1, values.dtype), np.cumsum(values)])
    return total[bounds[1:]] - total[bounds[:-1]]


def hashes(tokens: pa.Array) -> np.ndarray:
    """64-bit hashes of strings."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, tokens.cast(pa.binary()).to_pylist()), np.uint64, len(tokens))


def mixed(values: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit values, one to one, so that every bit depends on all bits."""
    values = values ^ (values >> np.uint64(32))
    for _ in range(2):
        values *= np.uint64(0xD6E8FEB86659FD93)
        values ^= values >> np.uint64(32)
    return values


def shingles(tokens: np.ndarray, size: int) -> np.ndarray:
    """Hashes of each run of ``size`` hashed tokens, by the position of its first."""
    n = max(0, len(tokens) - size + 1)
    total = np.zeros(n, np.uint64)
    for i in range(size):
        total = mixed(total + tokens[i : i + n])
    return total
