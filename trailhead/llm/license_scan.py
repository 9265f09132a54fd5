"""License notices in texts, found even when a few characters differ.

A text is reduced to its lower-case words joined by single spaces.  License
names are counted as exact phrases.  Longer notices may hold a few edits: a
notice with at most ``k`` edits still contains one of ``k + 1`` pieces
unchanged, so the pieces serve as exact seeds, and only the surroundings of a
seed are matched with bounded errors.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from trailhead.llm.frames import text_function
from trailhead.session import read_table

#: License names as exact phrases, with their labels.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Sentences from public license texts, with their labels.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "licensed under the apache license version 2 0": "apache",
    "licensed under the gnu general public license": "gpl",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu": "gpl",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "subject to the terms of the mozilla public license": "mpl",
    "permission to use copy modify and or distribute this software for any purpose with or without fee": "isc",
    "licensed under a creative commons attribution": "cc-by",
}
#: One edit is allowed for this many characters of a notice.
CHARS_PER_EDIT = 12

_WORD_BYTES = {*b"0123456789abcdefghijklmnopqrstuvwxyz", *range(128, 256)}
_TO_WORDS = bytes(c if c in _WORD_BYTES else 32 for c in bytes(range(256)).lower())


def words_only(text: str) -> bytes:
    """Words of the text (ASCII letters in lower case, digits, any non-ASCII), each between single spaces."""
    return b" %b " % b" ".join(text.encode("utf-8", "replace").translate(_TO_WORDS).split())


@lru_cache(maxsize=1)
def _notices() -> list[tuple[str, int, int, list[tuple[int, bytes]], regex.Pattern]]:
    """Label, length, allowed edits, seeds with their offsets, and bounded-error pattern of each notice."""
    out = []
    for notice, label in NOTICES.items():
        text = notice.encode()
        edits = len(text) // CHARS_PER_EDIT
        cuts = [len(text) * i // (edits + 1) for i in range(edits + 2)]
        seeds = [(a, text[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)]
        out.append((label, len(text), edits, seeds, regex.compile(b"(?e)(?:%b){e<=%d}" % (regex.escape(text), edits))))
    return out


def _places(words: bytes, part: bytes) -> list[int]:
    found, at = [], words.find(part)
    while at >= 0:
        found.append(at)
        at = words.find(part, at + 1)
    return found


def notice_spans(words: bytes) -> list[tuple[int, int, str, int]]:
    """(start, end, label, edits) of each notice, as byte positions in ``words``; overlapping finds count once."""
    found = []
    for label, length, edits, seeds, pattern in _notices():
        near = sorted({max(0, at - offset - edits) for offset, seed in seeds for at in _places(words, seed)})
        done = -1
        for start in near:
            if start <= done:
                continue
            # nearby seeds point to about the same place, so the window has room for all of them
            match = pattern.search(words, start, start + length + 4 * edits + 1)
            if match:
                found.append((match.start(), match.end(), label, sum(match.fuzzy_counts)))
                done = match.end() - edits - 1
    return sorted(found)


def scan_licenses(text: str | None) -> tuple:
    """Values of ``license_findings`` for one text; a null text counts as empty."""
    words = words_only(text or "")
    starts_of_words = np.flatnonzero(np.frombuffer(words, np.uint8) == 32)
    word_at = lambda position: int(np.searchsorted(starts_of_words, position, "right")) - 1
    base = [(at, label) for phrase, label in PHRASES.items() for at in _places(words, b" %b " % phrase.encode())]
    starts = [word_at(at) for at, _ in base]
    notices = notice_spans(words)
    base_labels = {label for _, label in base}
    spans = [f"{label}:{word_at(a)}:{word_at(b - 1) + 1}:{edits}" for a, b, label, edits in notices]
    exactness = [1 - edits / (b - a) for a, b, _, edits in notices]
    return (len(words.split()), len(base), min(starts, default=None), max(starts, default=None),
            ",".join(sorted(base_labels)), ",".join(sorted(base_labels | {n[2] for n in notices})),
            1.0 if base else max(exactness, default=0.0), ",".join(spans))


#: Column function.  ``n_words``; ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` of exact license
#: names; ``labels`` of names and notices; ``score`` (1 for an exact name, else the likeness of the best notice, 0
#: without any); ``notices`` as ``label:first word:end word:edits``.
license_findings = text_function(
    scan_licenses, n_words=pa.int64(), n_base=pa.int64(), first_word=pa.int64(), last_word=pa.int64(),
    base_labels=pa.string(), labels=pa.string(), score=pa.float64(), notices=pa.string())


def license_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """License names and notices in every document."""
    docs = read_table(spark, base_dir, "documents", ["doc_id", "text"])
    return docs.select("doc_id", license_findings("text").alias("found")).select("doc_id", "found.*")
