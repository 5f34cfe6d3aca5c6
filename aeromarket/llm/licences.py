"""Licence notices in texts, found through a positional index of the notices' rarest words.

A notice is looked up by the few of its words that the corpus uses least. Where one of them
stands, its place in the notice gives the place where the notice would start; places that its
words agree on are compared word by word, and count only with the notice's key phrases.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from aeromarket.llm.text import LETTERS, Split, sliced, words
from aeromarket.llm.weights import word_weights

#: Phrases that count wherever their words follow each other, with their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Notices: label, wording, and the phrases that must be there.
NOTICES = [
    ("apache-2.0", "licensed under the apache license version 2 0", ["apache license"]),
    ("mit", "released under the mit license", ["mit license"]),
    (
        "mit-terms",
        "permission is hereby granted free of charge to any person obtaining a copy of this software and "
        "associated documentation files to deal in the software without restriction",
        ["hereby granted free of charge", "without restriction"],
    ),
    (
        "isc",
        "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted",
        ["with or without fee"],
    ),
    (
        "bsd",
        "redistribution and use in source and binary forms with or without modification are permitted provided that "
        "the following conditions are met",
        ["source and binary forms"],
    ),
    (
        "bsd-3-clause",
        "neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
        "products derived from this software without specific prior written permission",
        ["endorse or promote products derived from this software"],
    ),
    (
        "bsd-4-clause",
        "all advertising materials mentioning features or use of this software must display the following acknowledgement",
        ["all advertising materials mentioning features"],
    ),
    ("gpl-2.0", "licensed under the gnu general public license version 2", ["general public license version 2"]),
    ("gpl-3.0", "licensed under the gnu general public license version 3", ["general public license version 3"]),
    *(
        (
            f"gpl-{version}.0",
            "you can redistribute it and or modify it under the terms of the gnu general public license as published by "
            f"the free software foundation either version {version} of the license or at your option any later version",
            ["gnu general public license", f"version {version} of the license"],
        )
        for version in (2, 3)
    ),
    ("lgpl", "licensed under the gnu lesser general public license", ["lesser general public license"]),
    ("agpl", "licensed under the gnu affero general public license", ["affero general public license"]),
    ("mpl-2.0", "this source code form is subject to the terms of the mozilla public license v 2 0", ["mozilla public license"]),
    ("cc-by-4.0", "licensed under cc by 4 0", ["cc by 4 0"]),
    ("cc-by-sa-4.0", "licensed under cc by sa 4 0", ["cc by sa"]),
    ("cc-by-nc-4.0", "licensed under cc by nc 4 0", ["cc by nc"]),
    ("unlicense", "this is free and unencumbered software released into the public domain", ["free and unencumbered software"]),
]

#: Identifiers that a line "SPDX-License-Identifier:" may give; they are labels too.
IDENTIFIERS = [
    "agpl-3.0", "apache-2.0", "bsd-2-clause", "bsd-3-clause", "bsd-4-clause", "bsl-1.0", "cc-by-4.0", "cc-by-nc-4.0", "cc-by-sa-4.0",
    "cc0-1.0", "epl-2.0", "gpl-2.0", "gpl-3.0", "isc", "lgpl-2.1", "lgpl-3.0", "mit", "mpl-2.0", "unlicense", "zlib",
]

#: Words by which a notice is looked up, and words by which it may be shifted or lack others.
ANCHORS, SLACK, LEAST_SHARE = 3, 2, 0.75


class Template(NamedTuple):
    """A wording to find: all of it for a phrase, most of it for a notice."""

    label: str
    words: list[str]
    keys: list[list[str]]
    phrase: bool


def templates() -> list[Template]:
    """The phrases and notices, split into words."""
    lines = [(label, f"spdx license identifier {re.sub('[-.]', ' ', label)}") for label in IDENTIFIERS]
    return [
        *(Template(label, text.split(), [], True) for text, label in PHRASES.items()),
        *(Template(label, text.split(), [k.split() for k in keys], False) for label, text, keys in NOTICES),
        *(Template(label, line.split(), [line.split()], False) for label, line in lines),
    ]


def rare_word_index(wanted: list[Template], weights: dict[str, float], anchors: int = ANCHORS) -> dict[str, list[tuple[int, int]]]:
    """Postings (template, place in it) of each template's highest-IDF words."""
    index = defaultdict(list)
    for t, template in enumerate(wanted):
        seen = sorted({w for w in template.words if w in weights}, key=lambda w: (-weights[w], w))
        needed = template.words if template.phrase else [w for key in template.keys for w in key]
        if not all(w in weights for w in needed):
            continue  # a word that no document has
        for word in seen[: 1 if template.phrase else anchors]:
            # A phrase is looked up by one place, so each place in a text is found once.
            places = [i for i, w in enumerate(template.words) if w == word]
            index[word] += [(t, i) for i in (places[:1] if template.phrase else places)]
    return dict(index)


class Found(NamedTuple):
    """A place in a text: the first word, and the share of the template's words there."""

    text: int
    template: int
    start: int
    share: float


def search(split: Split, wanted: list[Template], index: dict[str, list[tuple[int, int]]]) -> list[Found]:
    """All places of the templates in a batch of split texts."""
    anchors = pa.array(list(index), pa.string())
    at = pc.fill_null(pc.index_in(split.words, value_set=anchors), -1).to_numpy(zero_copy_only=False)[split.codes]
    hits = np.flatnonzero(at >= 0)
    if not len(hits):
        return []
    postings = list(index.values())
    places = {
        (text, t, int(hit) - offset)
        for hit, text in zip(hits, np.searchsorted(split.bounds, hits, side="right") - 1, strict=True)
        for t, offset in postings[at[hit]]
    }
    known = {w: i for i, w in enumerate(split.words.to_pylist())}
    codes = [np.array([known.get(w, -1) for w in t.words]) for t in wanted]
    keys = [[[known.get(w, -1) for w in key] for key in t.keys] for t in wanted]
    found = []
    for text, t, start in sorted(places):
        first, last = split.bounds[text], split.bounds[text + 1]
        size = len(codes[t])
        if wanted[t].phrase:
            if start >= first and start + size <= last and np.array_equal(split.codes[start : start + size], codes[t]):
                found.append(Found(text, t, start - first, 1.0))
            continue
        matched = np.zeros(size, bool)
        for shift in range(-SLACK, SLACK + 1):
            own = np.arange(start + shift, start + shift + size)
            inside = (own >= first) & (own < last)
            matched[inside] |= split.codes[own[inside]] == codes[t][inside]
        near = split.codes[max(first, start - SLACK) : max(first, min(last, start + size + SLACK))].tolist()
        if matched.mean() >= LEAST_SHARE and all(any(near[i : i + len(k)] == k for i in range(len(near))) for k in keys[t]):
            found.append(Found(text, t, max(0, start - first), float(matched.mean())))
    return found


def scan_licences(docs: DataFrame) -> DataFrame:
    """Licence phrases and notices of each document.

    Columns: doc_id; n_words; n_base, first_word and last_word, the number of places of
    PHRASES and the first and last word at which one starts (null if there is none);
    base_labels and labels, sorted and joined by commas, of phrases and of both; score, the
    largest share of a notice or phrase that is there (0 to 1). Null texts count as empty.
    Every row gets a row, also rows that repeat a doc_id.
    """
    wanted = templates()
    index = rare_word_index(wanted, word_weights(docs, sorted({w for t in wanted for w in t.words})))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            split = words(pc.ascii_lower(batch["text"]), LETTERS)
            n = batch.num_rows
            starts, base, labels, score = ([[] for _ in range(n)], [set() for _ in range(n)], [set() for _ in range(n)], [0.0] * n)
            for text, t, start, share in search(split, wanted, index):
                if wanted[t].phrase:
                    starts[text].append(int(start))
                    base[text].add(wanted[t].label)
                labels[text].add(wanted[t].label)
                score[text] = max(score[text], share)
            yield pa.record_batch({
                "doc_id": batch["doc_id"],
                "n_words": pa.array(np.diff(split.bounds).astype(np.int64)),
                "n_base": pa.array([len(s) for s in starts], pa.int64()),
                "first_word": pa.array([min(s, default=None) for s in starts], pa.int64()),
                "last_word": pa.array([max(s, default=None) for s in starts], pa.int64()),
                "base_labels": pa.array([",".join(sorted(s)) for s in base]),
                "labels": pa.array([",".join(sorted(s)) for s in labels]),
                "score": pa.array(score, pa.float64()),
            })

    schema = (
        "doc_id bigint, n_words bigint, n_base bigint, first_word bigint, last_word bigint, "
        "base_labels string, labels string, score double"
    )
    return docs.select("doc_id", "text").mapInArrow(scan, schema)


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return scan_licences(spark.read.parquet(f"{data_dir}/documents.parquet"))
