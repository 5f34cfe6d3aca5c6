"""Token counts, token files and SentencePiece ids against the libraries themselves."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from tokenizers import Tokenizer

from aeromarket.llm import sentence_pieces, token_counts, token_files
from aeromarket.llm.encoding import added_strings, json_encoder
from aeromarket.llm.text import pieces
from aeromarket.sources.storage import new_run_dir

FOLDER = os.environ["TOKENIZER_DIR"]


def definition(name: str) -> str:
    with open(os.path.join(FOLDER, name), encoding="utf-8") as f:
        return f.read()


def test_counts_equal_the_library(odd_docs, odd_texts):
    library = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    wanted = [(i, len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for i, t in enumerate(odd_texts)]
    wanted.append(wanted[8])
    for frequent in (1 << 18, 3):  # with few frequent pieces, nearly all are joined
        found = token_counts.count_tokens(odd_docs, definition("byte_bpe_50k.json"), limit=10, frequent=frequent).collect()
        assert sorted(tuple(r)[:3] for r in found) == sorted(wanted)
        assert all(r.over_limit == (r.n_tokens > 10) for r in found)


def test_files_hold_all_ids_in_order(spark, odd_docs, odd_texts):
    library = Tokenizer.from_file(os.path.join(FOLDER, "word_bpe_49k.json"))
    wanted, start = [], 0
    for i in sorted([*range(len(odd_texts)), 8]):
        ids = [*library.encode(odd_texts[i] or "", add_special_tokens=False).ids, 1]
        wanted.append((i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    path = new_run_dir(spark, "token-files-test")
    token_files.write_token_files(odd_docs, definition("word_bpe_49k.json"), path)
    files = token_files.read_token_files(spark, path)
    assert sorted(map(tuple, token_files.token_file_index(files).collect())) == wanted
    assert "doc_id" in files.where("doc_id = 5")._jdf.queryExecution().toString().split("PushedFilters")[1][:80]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_survives_a_full_memory(odd_texts, name):
    library, encoder = Tokenizer.from_file(os.path.join(FOLDER, name)), json_encoder(definition(name))
    encoder.remembered = 10
    for text in odd_texts:
        ids, bounds, _ = encoder(pieces(pa.array([text or ""]), after_words=True, whole=added_strings(definition(name))))
        assert ids.tolist() == library.encode(text or "", add_special_tokens=False).ids
        assert bounds.tolist() == [0, len(ids)]


def test_sentence_pieces_equal_the_library_and_decode(odd_docs, odd_texts):
    model = sentence_pieces.bundled_model()
    native = sentencepiece.SentencePieceProcessor(model_proto=model)
    encoded = sentence_pieces.encode_texts(odd_docs, model)
    found = {r.doc_id: r for r in encoded.collect()}
    assert {i: list(r.ids) for i, r in found.items()} == {i: native.encode(t or "") for i, t in enumerate(odd_texts)}
    # The marker for spaces can't be told from a space afterwards.
    assert {i for i, r in found.items() if not r.restored} == {i for i, t in enumerate(odd_texts) if "▁" in (t or "")}
    decoded = {r.doc_id: r.text for r in sentence_pieces.decode_ids(encoded, model).collect()}
    assert decoded == {i: native.decode(native.encode(t or "")) for i, t in enumerate(odd_texts)}


def test_unigram_models_are_rebuilt():
    entries = [("<unk>", 0.0, 2), ("▁", -3.0, 1), ("a", -2.0, 1), ("b", -2.5, 1), ("ab", -1.0, 1), ("▁ab", -1.5, 1)]
    model = sentence_pieces.PieceModel(*(list(c) for c in zip(*entries, strict=True)), sentence_pieces.UNIGRAM, False, 0, b"", True, False)
    assert sentence_pieces.rebuild(model).encode(" abab", add_special_tokens=False).tokens == ["▁ab", "ab"]


def test_tables_without_rows(spark, no_docs):
    assert token_counts.count_tokens(no_docs, definition("byte_bpe_50k.json")).count() == 0
    assert sentence_pieces.encode_texts(no_docs, sentence_pieces.bundled_model()).count() == 0
    path = new_run_dir(spark, "token-files-test")
    token_files.write_token_files(no_docs, definition("word_bpe_49k.json"), path)
    assert token_files.token_file_index(token_files.read_token_files(spark, path)).count() == 0
