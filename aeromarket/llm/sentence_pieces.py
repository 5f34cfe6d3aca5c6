"""SentencePiece encoding and decoding through the tokenizers library.

A model file is read field by field and rebuilt as a tokenizers pipeline: normaliser, the
marker that stands for a space, unigram scores or merges, and byte fallback. As no piece of
such a vocabulary goes on past a space, texts are encoded by distinct word. Each distinct word
is encoded by the sentencepiece library too; where the two differ, its ids count and the
document is marked.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterator
from functools import lru_cache
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from aeromarket.llm.encoding import PieceEncoder, list_array
from aeromarket.llm.text import Split, pieces, sliced

MARKER = "▁"
#: Kinds of vocabulary entries, as the model format numbers them.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
UNIGRAM, BPE = 1, 2
#: Bytes of text encoded at a time, and pieces remembered; with two libraries' models in memory both are small.
SLICE_BYTES, REMEMBERED = 4 << 20, 1 << 19


class PieceModel(NamedTuple):
    """What a model file says that encoding and decoding need."""

    pieces: list[str]
    scores: list[float]
    kinds: list[int]
    algorithm: int
    byte_fallback: bool
    unknown: int
    normaliser: bytes
    leading_space: bool
    squeeze_spaces: bool


def fields(message: bytes) -> Iterator[tuple[int, Any]]:
    """Field numbers and values of a protobuf message; floats and nested messages as bytes."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = message[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(message):
        key = varint()
        if key & 7 == 0:
            yield key >> 3, varint()
            continue
        length = {1: 8, 5: 4}.get(key & 7) or varint()
        yield key >> 3, message[at : at + length]
        at += length


@lru_cache(maxsize=4)
def parse_model(data: bytes) -> PieceModel:
    """Read the vocabulary, trainer and normaliser parts of a sentencepiece model file."""
    vocabulary, trainer, rules = [], {}, {}
    for number, value in fields(data):
        if number == 1:
            entry = dict(fields(value))
            vocabulary.append((entry[1].decode(), struct.unpack("<f", entry.get(2, bytes(4)))[0], entry.get(3, NORMAL)))
        elif number == 2:
            trainer = dict(fields(value))
        elif number == 3:
            rules = dict(fields(value))
    names, scores, kinds = (list(column) for column in zip(*vocabulary, strict=True))
    return PieceModel(
        names, scores, kinds, trainer.get(3, UNIGRAM), bool(trainer.get(35, 0)), trainer.get(40, 0),
        rules.get(2, b""), bool(rules.get(3, 1)), bool(rules.get(4, 1)),
    )


def merges(model: PieceModel) -> list[tuple[str, str]]:
    """Pairs of pieces that join into a piece, those with the best scores first."""
    usable = {p: i for i, (p, kind) in enumerate(zip(model.pieces, model.kinds, strict=True)) if kind in (NORMAL, USER_DEFINED)}
    found = []
    for piece, i in usable.items():
        for cut in range(1, len(piece)):
            left, right = piece[:cut], piece[cut:]
            if left in usable and right in usable:
                found.append((-model.scores[i], i, usable[left], usable[right], (left, right)))
    return [pair for *_, pair in sorted(found)]


def rebuild(model: PieceModel):
    """A tokenizers.Tokenizer with the model's normaliser, marker, scores and byte fallback.

    It expects the leading space in the text, which ``encode`` puts there.
    """
    from tokenizers import Regex, Tokenizer, decoders, models, normalizers

    if model.algorithm == UNIGRAM:
        backend = models.Unigram(list(zip(model.pieces, model.scores, strict=True)), unk_id=model.unknown, byte_fallback=model.byte_fallback)
    elif model.algorithm == BPE:
        vocabulary = {p: i for i, p in enumerate(model.pieces)}
        backend = models.BPE(vocabulary, merges(model), unk_token=model.pieces[model.unknown], fuse_unk=True, byte_fallback=model.byte_fallback)
    else:
        raise ValueError("only unigram and BPE models are supported")
    tokenizer = Tokenizer(backend)
    steps = [normalizers.Precompiled(model.normaliser)] if model.normaliser else []
    if model.squeeze_spaces:
        steps += [normalizers.Strip(), normalizers.Replace(Regex(" {2,}"), " ")]
    tokenizer.normalizer = normalizers.Sequence([*steps, normalizers.Replace(" ", MARKER)])
    tokenizer.decoder = decoders.Sequence([decoders.Replace(MARKER, " "), decoders.ByteFallback(), decoders.Fuse(), decoders.Strip(" ", 1, 0)])
    return tokenizer


class Codec:
    """Encoder and decoder of one model, with what a Python worker keeps of it."""

    def __init__(self, data: bytes) -> None:
        import sentencepiece
        from tokenizers import normalizers

        self.model = model = parse_model(data)
        self.native = sentencepiece.SentencePieceProcessor(model_proto=data)
        self.backend = rebuild(model)
        self.prepare = self.backend.normalizer if model.normaliser or model.squeeze_spaces else None
        if self.prepare is not None:
            self.backend.normalizer = normalizers.Sequence([])
        self.by_word = not any(re.search(f"[^{MARKER}]{MARKER}", p) for p in model.pieces)
        self.encoder = PieceEncoder(self.encode_pieces, REMEMBERED)
        plain = [self.surface(i) for i in range(len(model.pieces))]
        self.surfaces = pa.array(plain, pa.binary())

    def surface(self, i: int) -> bytes:
        """The bytes that id ``i`` stands for."""
        piece, kind = self.model.pieces[i], self.model.kinds[i]
        if kind == BYTE:
            return bytes([int(piece[1:-1], 16)])
        return {CONTROL: b"", UNKNOWN: " ⁇ ".encode()}.get(kind, piece.replace(MARKER, " ").encode())

    def encode_pieces(self, texts: list[str]) -> tuple[list[list[int]], list[bool]]:
        """Ids by the tokenizers library, and where sentencepiece differs, whose ids count then."""
        found = [e.ids for e in self.backend.encode_batch_fast(texts, add_special_tokens=False)]
        # sentencepiece adds the leading space itself; words without one can't be given to it alone.
        bare = [t[1:] if self.model.leading_space and t[:1] in (" ", MARKER) else t for t in texts]
        native = self.native.encode(bare, num_threads=-1)
        differ = [ids != own and len(text) > 0 for ids, own, text in zip(found, native, bare, strict=True)]
        return [own if other else ids for ids, own, other in zip(found, native, differ, strict=True)], differ

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all texts in a row, their bounds by text, and whether the libraries agreed."""
        if self.prepare is not None:
            texts = pa.array([self.prepare.normalize_str(t).replace(MARKER, " ") for t in texts.to_pylist()], pa.string())
        if self.model.leading_space:
            texts = pc.if_else(pc.equal(texts, ""), texts, pc.binary_join_element_wise(" ", texts, ""))
        if self.by_word:
            split = pieces(texts, b" ")
        else:
            coded = texts.dictionary_encode()
            split = Split(coded.indices.to_numpy(zero_copy_only=False), coded.dictionary, np.arange(len(texts) + 1))
        ids, bounds, differing = self.encoder(split)
        return ids, bounds, differing == 0

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> pa.StringArray:
        """The texts that ids stand for; bytes that aren't UTF-8 become U+FFFD."""
        whole = self.surfaces.take(pa.array(ids.astype(np.int64)))
        offsets = np.frombuffer(whole.buffers()[1], np.int32)[: len(ids) + 1] if len(ids) else np.zeros(1, np.int32)
        data = whole.buffers()[2] if len(ids) else pa.py_buffer(b"")
        cuts = pa.py_buffer(np.ascontiguousarray(offsets[bounds]))
        texts = pa.StringArray.from_buffers(len(bounds) - 1, cuts, data)
        try:
            texts.validate(full=True)
        except pa.ArrowInvalid:
            texts = pa.array([t.decode("utf-8", "replace") for t in texts.cast(pa.binary()).to_pylist()], pa.string())
        if self.model.leading_space:
            texts = pc.if_else(pc.starts_with(texts, " "), pc.utf8_slice_codeunits(texts, 1), texts)
        return texts


@lru_cache(maxsize=2)
def codec(data: bytes) -> Codec:
    """The worker's codec for a model file's content."""
    return Codec(data)


def encode_texts(docs: DataFrame, model: bytes) -> DataFrame:
    """Per document: doc_id, ids, n_tokens, restored and same_as_native.

    restored says that decoding the ids gives the text back; same_as_native that the rebuilt
    tokenizer gave sentencepiece's own ids throughout. A null or empty text has no ids. Every
    row gets a row, in its place; other columns are left out.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(model)
        for batch in sliced(batches, size=SLICE_BYTES):
            ids, bounds, same = own.encode(batch["text"])
            yield pa.record_batch({
                "doc_id": batch["doc_id"], "ids": list_array(ids, bounds), "n_tokens": pa.array(np.diff(bounds).astype(np.int32)),
                "restored": pc.equal(own.decode(ids, bounds), batch["text"]), "same_as_native": pa.array(same),
            })
        own.encoder.clear()  # the worker may go on to other work

    schema = "doc_id bigint, ids array<int>, n_tokens int, restored boolean, same_as_native boolean"
    return docs.select("doc_id", "text").mapInArrow(encode, schema)


def decode_ids(encoded: DataFrame, model: bytes) -> DataFrame:
    """Per row: doc_id and the text that its ids stand for; null ids give an empty text."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(model)
        for batch in batches:
            lists = pc.fill_null(batch["ids"], pa.scalar([], batch["ids"].type))
            bounds = np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False))]).astype(np.int64)
            yield pa.record_batch({"doc_id": batch["doc_id"], "text": own.decode(lists.flatten().to_numpy(zero_copy_only=False), bounds)})

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id bigint, text string")


def document_sentence_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SentencePiece ids of every document, each decoded again and compared with its text."""
    return encode_texts(spark.read.parquet(f"{data_dir}/documents.parquet"), bundled_model())


def bundled_model() -> bytes:
    """The 32,000-piece model in the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()
