"""How likely a text is under a language model learned from other texts.

The model is an interpolated word-pair model with modified Kneser-Ney
smoothing: pairs seen in training keep their count less a discount, and what
the discounts leave goes to words by the number of different words that they
follow.  Spark counts words and pairs; the counts are written as sorted arrays
of hashes, in files of bounded size in the shared job folder.  Workers map these
files into memory and look up only what their texts ask for, so the size of the
model is bounded by the folder, not by memory.

Words are matched by 64 bits of their hash, the words of a pair by 32 bits each.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from trailhead.llm.frames import limit_batches, stored
from trailhead.llm.shingle_join import word_hashes
from trailhead.session import job_folder, read_table

#: Tokens whose counts share a file, about; and tokens that a task counts at a time.
SHARD_TOKENS = COUNTED_TOGETHER = 1 << 22
#: Characters of a token with the space after it, about.
TOKEN_CHARS = 6
#: Words with more than this share of a shard's tokens have their pairs spread over all shards ...
FREQUENT = 1 / 16
#: ... if they make up more than this share of all tokens, so that there are at most so many.
LEAST_SHARE = 1 / (1 << 16)
#: Counts from here on stand in a file of their own.
LARGE = 255

# What stands before the first word and after the last one.
_START, _END = np.uint64(0x5851F42D4C957F2D), np.uint64(0x14057B7EF767814F)


def tokens_of(text: str | None) -> np.ndarray:
    """Hashes of a text's words, with A to Z in lower case, and of the end; a null text is empty."""
    words = word_hashes(text or "")
    return np.append((words ^ (words >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9), _END)


def _short(words: np.ndarray) -> np.ndarray:
    return words >> np.uint64(32)


def _pairs(tokens: np.ndarray) -> np.ndarray:
    """Each token with the one before it."""
    words = _short(tokens)
    return np.insert(words[:-1], 0, _short(_START)) << np.uint64(32) | words


def _shard(short_hashes: np.ndarray, shards: int) -> np.ndarray:
    return (short_hashes * np.uint64(shards) >> np.uint64(32)).astype(np.int64)


def _pair_shard(pairs: np.ndarray, frequent: np.ndarray, shards: int) -> np.ndarray:
    """Pairs stand with their first word, those of frequent words are spread."""
    first = _short(pairs)
    spread = np.isin(first, frequent)
    return _shard(np.where(spread, _short(pairs * np.uint64(0x9E3779B97F4A7C15)), first), shards)


def _summed(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with the sum of each one's values."""
    order = np.argsort(keys, kind="stable")
    keys, values = keys[order], values[order]
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
    return keys[starts], np.add.reduceat(values, starts) if len(keys) else values


def _write(folder: str, name: str, **columns: np.ndarray) -> None:
    """Write arrays as one file.  A repeated task replaces the file by an equal one."""
    files, path = FileSystem.from_uri(f"{folder}/{name}.arrow")
    draft = f"{path}.{uuid.uuid4().hex}"
    files.create_dir(path.rpartition("/")[0], recursive=True)
    batch = pa.RecordBatch.from_pydict({c: pa.array(v) for c, v in columns.items()})
    with files.open_output_stream(draft) as out, pa.ipc.new_file(out, batch.schema) as writer:
        writer.write_batch(batch)
    files.move(draft, path)


@lru_cache(maxsize=4096)
def _mapped(path: str) -> dict[str, np.ndarray]:
    """The arrays of a file: mapped into memory where the folder is mounted, else read."""
    files, path = FileSystem.from_uri(path)
    if isinstance(files, LocalFileSystem):
        files = LocalFileSystem(use_mmap=True)
    batch = pa.ipc.open_file(files.open_input_file(path)).get_batch(0)
    return {name: batch[name].to_numpy() for name in batch.schema.names}


@dataclass
class PairModel:
    """Where the counts of a model are, and its totals."""
    folder: str
    shards: int
    #: Tokens and distinct tokens of the training texts.
    tokens: int = 0
    words: int = 0
    frequent: np.ndarray = field(default_factory=lambda: np.zeros(0, np.uint64))
    #: Discounts by count (0, 1, 2, 3 and more) of pairs, and of the numbers of words that a word follows.
    discounts: np.ndarray = field(default_factory=lambda: np.zeros(4))
    word_discounts: np.ndarray = field(default_factory=lambda: np.zeros(4))
    #: Distinct pairs, and the share of them that discounts leave for all words alike.
    pairs: int = 0
    spare: float = 1.0

    def _find(self, name: str, shard: np.ndarray, keys: np.ndarray, *columns: str) -> list[np.ndarray]:
        """Values of ``keys`` in the arrays ``name``; 0 where a key is missing."""
        found = [np.zeros(len(keys)) for _ in columns]
        if not self.tokens or not len(keys):
            return found
        order = np.argsort(shard, kind="stable")
        for rows in np.split(order, np.flatnonzero(np.diff(shard[order])) + 1):
            held = _mapped(f"{self.folder}/{name}-{shard[rows[0]]}.arrow")
            if len(held["key"]):
                at = np.minimum(np.searchsorted(held["key"], keys[rows]), len(held["key"]) - 1)
                same = held["key"][at] == keys[rows]
                for out, column in zip(found, columns, strict=True):
                    out[rows[same]] = held[column][at[same]]
        return found

    def word_counts(self, words: np.ndarray) -> np.ndarray:
        """How often distinct, sorted tokens stand in the training texts."""
        return self._find("words", _shard(_short(words), self.shards), words, "count")[0]

    def probabilities(self, pairs: np.ndarray) -> np.ndarray:
        """Probability of the second word of each pair after the first one."""
        first, second = _short(pairs), pairs & np.uint64(0xFFFFFFFF)
        words, place = np.unique(np.concatenate([first, second]), return_inverse=True)
        total, left, follows = self._find("contexts", _shard(words, self.shards), words, "total", "left", "follows")
        alone = (follows - self.word_discounts[np.minimum(follows, 3).astype(int)]) / max(1, self.pairs) \
            + self.spare / (self.words + 1)
        shard = _pair_shard(pairs, self.frequent, self.shards)
        count = self._find("pairs", shard, pairs, "count")[0]
        large = np.flatnonzero(count == LARGE)
        count[large] = self._find("large-pairs", shard[large], pairs[large], "count")[0]
        total, left, alone = total[place[:len(pairs)]], left[place[:len(pairs)]], alone[place[len(pairs):]]
        known = total > 0
        seen = (count - self.discounts[np.minimum(count, 3).astype(int)]) / np.where(known, total, 1)
        return np.where(known, seen + left * alone, alone)


def discounts(with_count: np.ndarray) -> np.ndarray:
    """What to take off counts of 0, 1, 2, and 3 or more, given how many keys have a count of 1, 2, 3 and 4.

    Where too few keys tell, half a count is taken off for each.
    """
    n = np.asarray(with_count, float)
    off = np.array([0, 0.5, 1.0, 1.5])
    if n[0] and n[1]:
        for k in (1, 2, 3):
            fitted = k - (k + 1) * n[0] / (n[0] + 2 * n[1]) * n[k] / n[k - 1] if n[k - 1] else 0
            off[k] = fitted if 0 < fitted < k else off[k]
    return off


def _counted(texts: DataFrame, keys_of: Callable[[np.ndarray], np.ndarray],
             shard_of: Callable[[np.ndarray], np.ndarray], shards: int) -> DataFrame:
    """``shard, keys, counts``: sorted keys of a stretch of texts with their counts, one row per shard."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [np.zeros(0, np.uint64)], 0

        def dealt() -> pa.RecordBatch:
            keys, counts = np.unique(np.concatenate(held), return_counts=True)
            shard = shard_of(keys)
            order = np.argsort(shard, kind="stable")
            ends = np.searchsorted(shard[order], np.arange(1, shards))
            parts = lambda values: [p.tobytes() for p in np.split(values[order], ends)]
            return pa.RecordBatch.from_pydict({"shard": np.arange(shards), "keys": parts(keys),
                                               "counts": parts(counts.astype(np.uint32))})

        for batch in batches:
            for text in batch[0]:
                held.append(keys_of(tokens_of(text.as_py())))
                size += len(held[-1])
                if size >= COUNTED_TOGETHER:
                    yield dealt()
                    held, size = [np.zeros(0, np.uint64)], 0
        yield dealt()

    return texts.mapInArrow(count, "shard long, keys binary, counts binary")


def _joined(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.concatenate([np.frombuffer(b.as_buffer(), kind) for b in column])


def _merged(table: pa.Table) -> tuple[int, np.ndarray, np.ndarray]:
    return table["shard"][0].as_py(), *_summed(_joined(table["keys"], np.uint64),
                                               _joined(table["counts"], np.uint32).astype(np.int64))


def _write_words(texts: DataFrame, model: PairModel) -> None:
    """Count words; sets the totals and the frequent words."""
    folder, shards = model.folder, model.shards

    def write(table: pa.Table) -> pa.Table:
        shard, words, counts = _merged(table)
        _write(folder, f"words-{shard}", key=words, count=counts)
        often = counts > FREQUENT * SHARD_TOKENS
        return pa.table({"words": [len(words)], "tokens": [counts.sum()],
                         "frequent": pa.array([_short(words[often]).astype(np.int64)], pa.list_(pa.int64())),
                         "times": pa.array([counts[often]], pa.list_(pa.int64()))})

    written = stored(_counted(texts, lambda tokens: tokens, lambda words: _shard(_short(words), shards), shards)
                     .groupBy("shard").applyInArrow(write, "words long, tokens long, frequent array<long>, times array<long>"),
                     "word-files")
    model.words, model.tokens = (n or 0 for n in written.agg(F.sum("words"), F.sum("tokens")).first())
    often = (written.select(F.explode(F.arrays_zip("frequent", "times")).alias("w"))
             .where(F.col("w.times") > LEAST_SHARE * model.tokens).select("w.frequent").collect())
    # every text has a first word
    model.frequent = np.array(sorted({int(_short(_START)), *(r[0] for r in often)}), np.uint64)


# What a pair tells about its words: how often the first has a word after it, with how many words once, twice and
# more often; and that the second follows one more word.
_TOTAL, _ONCE, _TWICE, _MORE, _FOLLOWS = range(5)


def _write_pairs(texts: DataFrame, model: PairModel) -> DataFrame:
    """Count pairs; returns what they tell about single words as ``shard, fact, keys, counts``, and sets discounts."""
    folder, shards, frequent = model.folder, model.shards, model.frequent

    def write(table: pa.Table) -> pa.Table:
        own, pairs, counts = _merged(table)
        _write(folder, f"pairs-{own}", key=pairs, count=np.minimum(counts, LARGE).astype(np.uint8))
        large = counts >= LARGE
        _write(folder, f"large-pairs-{own}", key=pairs[large], count=counts[large])
        first = _short(pairs)
        facts = {_TOTAL: (first, counts), _FOLLOWS: (pairs & np.uint64(0xFFFFFFFF), np.ones_like(counts))}
        for fact, chosen in ((_ONCE, counts == 1), (_TWICE, counts == 2), (_MORE, counts > 2)):
            facts[fact] = first[chosen], np.ones(chosen.sum(), np.int64)
        rows = []
        for fact, (words, values) in facts.items():
            words, values = _summed(words, values)
            ends = np.searchsorted(_shard(words, shards), np.arange(1, shards))
            rows += [(shard, fact, w.astype(np.uint32).tobytes(), v.tobytes(), None)
                     for shard, (w, v) in enumerate(zip(np.split(words, ends), np.split(values, ends), strict=True))]
        rows.append((None, None, None, None, [int((counts == k).sum()) for k in (1, 2, 3, 4)]))
        return pa.Table.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), _FACTS.types, strict=True)],
                                    schema=_FACTS)

    facts = stored(_counted(texts, _pairs, lambda pairs: _pair_shard(pairs, frequent, shards), shards)
                   .groupBy("shard").applyInArrow(write, "shard long, fact int, keys binary, counts binary, with_count array<long>"),
                   "pair-files")
    model.discounts = discounts([n or 0 for n in facts.agg(*[F.sum(F.col("with_count")[k]) for k in range(4)]).first()])
    return facts.where("shard is not null").drop("with_count")


_FACTS = pa.schema([("shard", pa.int64()), ("fact", pa.int32()), ("keys", pa.binary()), ("counts", pa.binary()),
                    ("with_count", pa.list_(pa.int64()))])


def _write_contexts(facts: DataFrame, model: PairModel) -> None:
    """Bring together what pairs tell about each word; sets the discounts of single words."""
    folder, off = model.folder, model.discounts

    def write(table: pa.Table) -> pa.Table:
        known = {}
        for fact in range(5):
            rows = table.filter(pa.compute.equal(table["fact"], fact))
            known[fact] = _summed(_joined(rows["keys"], np.uint32), _joined(rows["counts"], np.int64))
        words = np.union1d(known[_TOTAL][0], known[_FOLLOWS][0])
        value = np.zeros((5, len(words)), np.int64)
        for fact, (own, values) in known.items():
            value[fact, np.searchsorted(words, own)] = values
        left = (off[1:] @ value[_ONCE:_MORE + 1]) / np.maximum(value[_TOTAL], 1)
        _write(folder, f"contexts-{table['shard'][0].as_py()}", key=words.astype(np.uint64), total=value[_TOTAL],
               left=left, follows=value[_FOLLOWS])
        follows = value[_FOLLOWS]
        return pa.table({"n": [[*((follows == k).sum() for k in (1, 2, 3, 4)), (follows > 2).sum(), follows.sum()]]},
                        schema=pa.schema([("n", pa.list_(pa.int64()))]))

    written = stored(facts.groupBy("shard").applyInArrow(write, "n array<long>"), "context-files")
    *with_count, more, model.pairs = (n or 0 for n in written.agg(*[F.sum(F.col("n")[k]) for k in range(6)]).first())
    model.word_discounts = discounts(with_count)
    if model.pairs:
        model.spare = float(model.word_discounts[1:] @ [*with_count[:2], more]) / model.pairs


def train_pair_model(docs: DataFrame, text_col: str = "text") -> PairModel:
    """Learn from all texts of ``docs``; null texts count as empty.  A table without rows gives a model that knows no word."""
    limit_batches(docs.sparkSession)
    texts = docs.select(F.col(text_col).alias("text"))
    size = texts.agg(F.sum(F.coalesce(F.length("text"), F.lit(0)) + TOKEN_CHARS)).first()[0] or 0
    model = PairModel(job_folder(docs.sparkSession, "pair-model"), max(1, round(size / TOKEN_CHARS / SHARD_TOKENS)))
    _write_words(texts, model)
    _write_contexts(_write_pairs(texts, model), model)
    return model


_SCORE = pa.struct([("n_tokens", pa.int64()), ("n_known", pa.int64()), ("base_score", pa.float64()), ("score", pa.float64()),
                    ("perplexity", pa.float64())])


def text_score(model: PairModel, text: Column | str) -> Column:
    """Tokens of a text with its end, those known from training, its log10 probability and its perplexity.

    ``base_score`` is the log10 probability under word counts alone, each
    raised by one.  A null text is scored as an empty one.
    """
    def score(texts: pa.Array) -> pa.Array:
        if not len(texts):
            return pa.array([], _SCORE)
        tokens = [tokens_of(t.as_py()) for t in texts]
        lengths = np.array([len(t) for t in tokens])
        starts = np.cumsum(lengths) - lengths
        words, place = np.unique(np.concatenate(tokens), return_inverse=True)
        count = model.word_counts(words)
        pairs, pair_place = np.unique(np.concatenate([_pairs(t) for t in tokens]), return_inverse=True)
        total = lambda values: np.add.reduceat(values, starts)
        full = total(np.log10(model.probabilities(pairs))[pair_place])
        columns = [lengths, total((count > 0).astype(np.int64)[place]),
                   total(np.log10((count + 1) / (model.tokens + model.words + 1))[place]), full, 10 ** (-full / lengths)]
        return pa.StructArray.from_arrays([pa.array(c) for c in columns], fields=list(_SCORE))

    score.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return arrow_udf(score, from_arrow_type(_SCORE))(text)


def likelihood_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scores of all documents under a model of six sevenths of them; the others are held out."""
    docs = read_table(spark, base_dir, "documents", ["doc_id", "text"])
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 7 == 2
    model = train_pair_model(docs.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), text_score(model, "text").alias("s")).select(
        "doc_id", "held_out", "s.n_tokens", "s.n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
        "s.base_score", "s.score", "s.perplexity")
