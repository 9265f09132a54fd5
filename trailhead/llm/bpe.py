"""Byte-pair encoding and decoding with a published word vocabulary.

A word starts as single symbols in a doubly linked list.  A priority queue
holds the merge rank of each adjacent pair; the lowest rank is merged first,
and entries whose symbols have changed meanwhile are skipped.
"""

from __future__ import annotations

import heapq
import json
import os
import unicodedata
from collections.abc import Callable
from functools import lru_cache
from hashlib import sha256

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession

from trailhead.llm.frames import text_function
from trailhead.session import read_table

#: Strings stay in memory up to this many; then the memory starts afresh.
REMEMBERED = 400_000
#: Longer strings are encoded each time.
REMEMBERED_LENGTH = 40

#: Number of tokens, their ids in decimal, and their vocabulary strings; both joined by spaces.
Entry = tuple[int, str, str]


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in vocabularies of this kind."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


class Memory(dict):
    """Entries of strings met before; others are made when asked for."""

    def __init__(self, make: Callable[[str], Entry]):
        self.make = make

    def __missing__(self, key: str) -> Entry:
        entry = self.make(key)
        if len(key) <= REMEMBERED_LENGTH:
            if len(self) >= REMEMBERED:
                self.clear()
            self[key] = entry
        return entry


def joined(entries: list[Entry]) -> Entry:
    """One entry for several in a row."""
    entries = [e for e in entries if e[0]]
    if not entries:
        return 0, "", ""
    counts, ids, strings = zip(*entries, strict=True)
    return sum(counts), " ".join(ids), " ".join(strings)


class WordBpe:
    """Encoder for one vocabulary file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        self.ids: dict[str, int] = spec["model"]["vocab"]
        self.ranks = {tuple(pair): rank for rank, pair in enumerate(spec["model"]["merges"])}
        self.end = spec["model"]["end_of_word_suffix"]
        added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.strings = {i: s for s, i in (self.ids | added).items()}
        self.added = added
        self.split_added = regex.compile("|".join(f"({regex.escape(s)})" for s in added)) if added else None
        self.words = regex.compile(next(p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"]
                                        if p["type"] == "Split"))
        self.symbols = byte_symbols()
        self.of_word, self.of_chunk = Memory(self.word_entry), Memory(self.chunk_entry)

    def merge(self, word: str) -> list[str]:
        """Vocabulary strings of one word."""
        symbols: list[str | None] = [self.symbols[b] for b in word.encode("utf-8", "replace")]
        symbols[-1] += self.end
        size = len(symbols)
        before, after = list(range(-1, size - 1)), list(range(1, size + 1))
        queue = [(rank, i, pair) for i, pair in enumerate(zip(symbols, symbols[1:], strict=False))
                 if (rank := self.ranks.get(pair)) is not None]
        heapq.heapify(queue)
        while queue:
            _, left, pair = heapq.heappop(queue)
            right = after[left]
            if right >= size or (symbols[left], symbols[right]) != pair:
                continue  # one of the two symbols has been merged since
            symbols[left], symbols[right] = pair[0] + pair[1], None
            after[left] = after[right]
            if after[left] < size:
                before[after[left]] = left
            for i in (before[left], left):
                if i >= 0 and after[i] < size:
                    new = (symbols[i], symbols[after[i]])
                    if (rank := self.ranks.get(new)) is not None:
                        heapq.heappush(queue, (rank, i, new))
        return [s for s in symbols if s is not None]

    def word_entry(self, word: str) -> Entry:
        strings = self.merge(word)
        return len(strings), " ".join(str(self.ids[s]) for s in strings), " ".join(strings)

    def chunk_entry(self, chunk: str) -> Entry:
        """Entry of a stretch of text: its special tokens and its words, which never span white space."""
        out = []
        for part in self.split_added.split(chunk) if self.split_added else [chunk]:
            if part in self.added:
                out.append((1, str(self.added[part]), part))
            elif part:
                # every character is lowered by itself: a capital sigma at a word's end is no exception
                lowered = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
                out += map(self.of_word.__getitem__, self.words.findall(lowered))
        return joined(out)

    def entry(self, text: str | None) -> Entry:
        """Entry of a whole text; a null text counts as empty."""
        chunks = filter(None, (text or "").replace("\n", " ").split(" "))
        return joined(list(map(self.of_chunk.__getitem__, chunks)))

    def encode(self, text: str | None) -> list[int]:
        """Token ids of a text; none for a null text."""
        return [int(i) for i in self.entry(text)[1].split()]

    def decode(self, ids: list[int]) -> str:
        """Vocabulary strings of the ids, with a space between tokens."""
        return " ".join(map(self.strings.__getitem__, ids))

    def digests(self, text: str | None) -> tuple[int, str, str]:
        """Number of tokens, digest of the ids in decimal, and digest of the decoded text."""
        count, ids, _ = self.entry(text)
        decoded = self.decode(list(map(int, ids.split())))
        return count, sha256(ids.encode()).hexdigest(), sha256(decoded.encode()).hexdigest()


@lru_cache(maxsize=2)
def word_bpe(path: str) -> WordBpe:
    """The encoder of a vocabulary file, loaded once in each Python process."""
    return WordBpe(path)


def token_ids(text: Column | str, vocabulary: str) -> Column:
    """Token ids of a text column as a struct with the array ``ids``."""
    return text_function(lambda t: (word_bpe(vocabulary).encode(t),), ids=pa.list_(pa.int32()))(text)


def decoded_text(ids: Column | str, vocabulary: str) -> Column:
    """Text of a column of id arrays as a struct with the string ``text``; null for null."""
    return text_function(lambda i: (None if i is None else word_bpe(vocabulary).decode(i),), text=pa.string())(ids)


def bpe_report(spark: SparkSession, base_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Token count, ids digest and decoded digest of every document.

    ``vocabulary`` is a tokenizer file that all executors can open; by default
    the word vocabulary in the folder named by ``TOKENIZER_DIR``.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    digests = text_function(lambda t: word_bpe(path).digests(t),
                            n_tokens=pa.int64(), ids_sha256=pa.string(), decoded_sha256=pa.string())
    docs = read_table(spark, base_dir, "documents", ["doc_id", "text"])
    return docs.select("doc_id", digests("text").alias("d")).select("doc_id", "d.*")
