"""Near duplicates: an exact similarity join on sets of five-word shingles.

Two documents are linked when their sets have a Jaccard similarity of at least
``THRESHOLD``.  The search works on groups of similar documents:

1. Documents with equal sets are taken as one.
2. Documents that agree in a min-hash are compared with the most typical one
   among them.  The links found this way form groups.
3. A matrix of shingles by groups holds the union of each group's shingles,
   with the sizes of their holders and how many shingles these have from there
   on.  That bounds how much a document can share with any member; only groups
   that can still hold a partner are opened.  Of two groups with many pairs
   between them, a few pairs are tried first: a link makes them one group.  Only
   where groups stay apart is a document compared with all possible members.

Step 3 misses no link.  All sets list their shingles in one common order, rare
before frequent ones.  Two similar sets share so many that the first shared
one comes early in both lists, and earlier still in the shorter set's
(``enough``).  A passage that many documents share comes late, and documents
that are almost, but not quite, similar leave too little behind it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import BooleanType

from trailhead.llm.bloom import key_filter, without_ids
from trailhead.llm.components import connected_components
from trailhead.llm.frames import limit_batches, stored
from trailhead.session import read_table

WORDS = 5
#: Slots into which shingles are counted to compare sets in short.
SLOTS = 512
#: Jaccard similarity from which documents are linked, in hundredths.
THRESHOLD = 75
#: Min-hashes per document in step 2.
MIN_HASHES = 8
#: At most so many pairs of two groups are tried before all are compared, chosen from so many partners a shingle.
TRIALS, LOTS = 64, 8
#: Shingles are counted in stretches of about this many; those that this many sets of a stretch have are listed.
COUNTED_TOGETHER, OFTEN = 4 << 20, 3
#: At most this many frequent shingles are ordered by their counts: 12 MB.
MAX_FREQUENT = 1 << 20

#: Texts are hashed in pieces of about this many bytes.
PIECE = 1 << 16
_SPACES = bytes(32 if c in b" \t\n\v\f\r" else c for c in bytes(range(256)).lower())
_ODD = np.random.default_rng(5).integers(0, 1 << 63, 256 + WORDS + MIN_HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE_CODES, _SHINGLE_CODES, _MIN_CODES = np.split(_ODD, [256, 256 + WORDS])
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def _powers(base: int, count: int) -> np.ndarray:
    factors = np.full(count + 1, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors, dtype=np.uint64)


_UP, _DOWN = _powers(_BASE, 2 * PIECE), _powers(_INVERSE, 2 * PIECE)


def _long_word_hash(word: bytes) -> int:
    """The hash that ``_piece_word_hashes`` gives a word, for a word of any length."""
    total = 0
    for start in range(0, len(word), PIECE):
        codes = _BYTE_CODES[np.frombuffer(word[start:start + PIECE], np.uint8)]
        total += int((codes * _UP[:len(codes)]).sum()) * pow(_BASE, start, 1 << 64)
    return total % (1 << 64)


def _piece_word_hashes(piece: bytes) -> np.ndarray:
    """A 64-bit hash of each word of bytes whose words are separated by spaces."""
    if len(piece) >= len(_UP):  # the last word is very long
        start = piece.rfind(b" ") + 1
        return np.append(_piece_word_hashes(piece[:start]), np.uint64(_long_word_hash(piece[start:])))
    codes = np.frombuffer(b" " + piece + b" ", np.uint8)
    edges = np.diff((codes != 32).view(np.int8))
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    # Sums of code times power up to each byte; a difference, moved to power 0, depends on the word alone.
    sums = np.zeros(len(piece) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[codes[1:-1]] * _UP[:len(piece)], out=sums[1:])
    return (sums[ends] - sums[starts]) * _DOWN[starts]


def word_hashes(text: str, codes: bytes = _SPACES) -> np.ndarray:
    """Hashes of the words of a text, split at ASCII white space, with A to Z in lower case.

    ``codes`` gives the byte that stands for each byte of the text; spaces separate words.
    """
    data = text.encode("utf-8", "replace").translate(codes)
    if len(data) <= PIECE:
        return _piece_word_hashes(data)
    parts, at = [], 0
    while at < len(data):
        cut = data.find(b" ", at + PIECE)
        cut = len(data) if cut < 0 else cut
        parts.append(_piece_word_hashes(data[at:cut]))
        at = cut
    return np.concatenate(parts)


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted hashes of a text's distinct shingles; one for a text with fewer words, none without words."""
    words = word_hashes(text or "")
    width = min(WORDS, len(words))
    if not width:
        return words
    mixed = np.full(len(words) - width + 1, width, np.uint64)
    for k in range(width):
        mixed = (mixed ^ (mixed >> np.uint64(29)) ^ words[k:len(words) - width + 1 + k]) * _SHINGLE_CODES[k]
    return np.unique(mixed ^ (mixed >> np.uint64(32)))


def prefix_size(size: int) -> int:
    """How many of its first shingles a set may have to show to share one with every similar set."""
    return size - -(-THRESHOLD * size // 100) + 1


def short_codes(shingles: np.ndarray) -> np.ndarray:
    """32-bit codes under which shingles are counted; rare clashes only make the common order a little worse."""
    return (shingles >> np.uint64(32)).astype(np.uint32)


def _often(codes: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Codes that at least ``OFTEN`` of the sets have, and how many do."""
    every = np.concatenate(codes)
    every.sort()
    often = np.unique(every[OFTEN - 1:][every[OFTEN - 1:] == every[:len(every) - OFTEN + 1]])
    return often, np.searchsorted(every, often, "right") - np.searchsorted(every, often)


_SKETCH = pa.schema([("doc_id", pa.int64()), ("n", pa.int64()), ("digest", pa.string()), ("mins", pa.list_(pa.int64())),
                     ("code", pa.int64()), ("sets", pa.int64())])


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Set size, set digest and min-hashes of each text; in rows without ``n``, frequent shingle codes."""
    codes, held, digests = [np.zeros(0, np.uint32)], 0, set()

    def listed() -> pa.RecordBatch:
        often, sets = _often(codes)
        empty = [pa.nulls(len(often), kind) for kind in _SKETCH.types[:4]]
        return pa.RecordBatch.from_arrays([*empty, pa.array(often, pa.int64()), pa.array(sets, pa.int64())], schema=_SKETCH)

    for batch in batches:
        rows = []
        for doc, text in zip(batch[0].to_pylist(), batch[1], strict=True):
            found = shingle_set(text.as_py())
            digest = xxhash.xxh3_128_hexdigest(found) if len(found) else None
            mins = (found[:, None] * _MIN_CODES).min(axis=0).view(np.int64) if len(found) else None
            rows.append((doc, len(found), digest, mins, None, None))
            if len(found) and digest not in digests:
                digests.add(digest)
                codes.append(short_codes(found))
                held += len(found)
            if held >= COUNTED_TOGETHER:
                yield listed()
                codes, held, digests = [np.zeros(0, np.uint32)], 0, set()
        columns = zip(*rows, strict=True) if rows else [[]] * len(_SKETCH)
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, _SKETCH.types, strict=True)],
                                         schema=_SKETCH)
    yield listed()


def _frequent_shingles(listed: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Sorted codes of frequent shingles and their counts; the least count is set so that their number stays bounded."""
    total = listed.agg(F.sum("sets")).first()[0] or 0
    least = max(2 * OFTEN, -(-total // MAX_FREQUENT))
    often = listed.groupBy("code").agg(F.sum("sets").alias("sets")).where(F.col("sets") >= least).toPandas()
    codes, counts = often["code"].to_numpy(np.uint32), often["sets"].to_numpy(np.int64)
    order = np.argsort(codes)
    return codes[order], counts[order]


def slot_counts(shingles: np.ndarray) -> bytes | None:
    """How many of a set's shingles fall into each slot; None for sets too large for one byte a slot."""
    counts = np.bincount((shingles & np.uint64(SLOTS - 1)).astype(np.int64), minlength=SLOTS)
    return counts.astype(np.uint8).tobytes() if counts.max() < 256 else None


def _may_be_similar(a: pa.Array, b: pa.Array) -> pa.Array:
    """False where two sets' slot counts leave too little in common; sets share no more than the smaller count of each slot."""
    known = pa.compute.and_(a.is_valid(), b.is_valid())
    counts = [np.frombuffer(b"".join(c.filter(known).to_pylist()), np.uint8).reshape(-1, SLOTS) for c in (a, b)]
    most, total = np.minimum(*counts).sum(axis=1, dtype=np.int64), sum(c.sum(axis=1, dtype=np.int64) for c in counts)
    possible = np.ones(len(a), bool)
    possible[known.to_numpy(zero_copy_only=False)] = (100 + THRESHOLD) * most >= THRESHOLD * total
    return pa.array(possible)


_may_be_similar.__annotations__ = {"a": pa.Array, "b": pa.Array, "return": pa.Array}


def _described(docs: DataFrame, pairs: DataFrame, describe: Callable[[np.ndarray], object], kind: pa.DataType,
               job: str) -> DataFrame:
    """``doc_id, value``: what ``describe`` makes of the shingle set of each text named in ``pairs``."""
    ids = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    involved = key_filter(ids, ids.count())
    schema = pa.schema([("doc_id", pa.int64()), ("value", kind)])

    def values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wanted = batch.filter(pa.array(involved.holds(batch[0])))
            for start in range(0, wanted.num_rows, 500):
                part = wanted.slice(start, 500)
                found = pa.array([describe(shingle_set(t.as_py())) for t in part[1]], kind)
                yield pa.RecordBatch.from_arrays([part[0], found], schema=schema)

    return stored(docs.mapInArrow(values, from_arrow_schema(schema)), job)


def similar_pairs(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """Those ``pairs`` (``a, b``) whose texts in ``docs`` (``doc_id, text``) are linked.

    Short counts rule out most pairs.  Whole sets are made, stored and sent
    around only for the texts of the others.
    """
    def with_values(pairs: DataFrame, values: DataFrame) -> DataFrame:
        side = lambda name: values.select(F.col("doc_id").alias(name), F.col("value").alias(f"{name}_value"))
        return pairs.join(side("a"), "a").join(side("b"), "b")

    pairs = stored(pairs, "pairs")
    if pairs.isEmpty():
        return pairs
    slots = _described(docs, pairs, slot_counts, pa.binary(), "slot-counts")
    pairs = stored(with_values(pairs, slots).where(arrow_udf(_may_be_similar, BooleanType())("a_value", "b_value"))
                   .select("a", "b").distinct(), "possible-pairs")
    sets = _described(docs, pairs, lambda found: found.view(np.int64), pa.list_(pa.int64()), "sets")
    shared = F.size(F.array_intersect("a_value", "b_value"))
    union = F.size("a_value") + F.size("b_value") - shared
    return with_values(pairs, sets).where((shared > 0) & (100 * shared >= THRESHOLD * union)).select("a", "b")


def _min_hash_pairs(sets: DataFrame) -> DataFrame:
    """Each set with the most typical one among those that share one of its min-hashes.

    A set is typical if many others share its min-hashes.  Which of equally
    typical sets is taken changes from min-hash to min-hash, so that a set
    meets several of a large group.
    """
    hashes = sets.select("id", "n", F.posexplode("mins").alias("k", "hash"))
    common = hashes.groupBy("k", "hash").agg(F.count("*").alias("sets")).where("sets > 1")
    shared = stored(hashes.join(common, ["k", "hash"]), "min-hashes")
    typical = shared.groupBy("id").agg(F.sum("sets").alias("typical"))
    middle = (shared.join(typical, "id").groupBy("k", "hash")
              .agg(F.max(F.struct("typical", F.xxhash64("id", "k"), "id", "n")).alias("middle"))
              .select("k", "hash", F.col("middle.id").alias("a"), F.col("middle.n").alias("a_n")))
    return (shared.join(middle, ["k", "hash"]).where("a <> id").where(_sizes_fit("a_n", "n"))
            .select(F.least("a", "id").alias("a"), F.greatest("a", "id").alias("b")).distinct())


def _sizes_fit(a: str, b: str) -> Column:
    return (100 * F.least(a, b)) >= (THRESHOLD * F.greatest(a, b))


def enough(shared: Column, a: Column | str, b: Column | str) -> Column:
    """Whether sets of sizes ``a`` and ``b`` that share at most so many shingles can be similar."""
    return (100 + THRESHOLD) * shared >= THRESHOLD * (F.col(a) + F.col(b))


def _prefixes(docs: DataFrame, frequent: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """``shingle, id, rest``: the first shingles of each set, rare before frequent ones, if another set shows them too.

    ``rest`` counts the set's shingles from this one on.
    """
    shared = docs.sparkSession.sparkContext.broadcast(frequent)

    def first_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        listed, counts = shared.value
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                chosen, rest = [], []
                for text in part[1]:
                    found = shingle_set(text.as_py())
                    if len(listed) and len(found):
                        codes = short_codes(found)
                        at = np.minimum(np.searchsorted(listed, codes), len(listed) - 1)
                        found = found[np.argsort(np.where(listed[at] == codes, counts[at], 0), kind="stable")]
                    chosen.append(found[:prefix_size(len(found))] if len(found) else found)
                    rest.append(np.arange(len(found), len(found) - len(chosen[-1]), -1))
                ids = np.repeat(part[0].to_numpy(zero_copy_only=False), [len(c) for c in chosen])
                yield pa.RecordBatch.from_pydict({
                    "shingle": np.concatenate([*chosen, np.zeros(0, np.uint64)]).view(np.int64),
                    "id": pa.array(ids, pa.int64()),
                    "rest": pa.array(np.concatenate([*rest, np.zeros(0, np.int64)]), pa.int32())})

    def shown_twice(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows of a sorted stream whose shingle stands in the row before or after as well."""
        last, seen = None, False  # the row before, which waits for its successor
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = pa.Table.from_batches([batch] if last is None else [last, batch])
            shingles = rows["shingle"].to_numpy()
            same = shingles[1:] == shingles[:-1]
            keep = np.append(same, False) | np.insert(same, 0, seen)
            yield from rows.slice(0, len(rows) - 1).filter(pa.array(keep[:-1])).to_batches()
            last, seen = batch.slice(batch.num_rows - 1), bool(keep[-1])
        if seen:
            yield last

    schema = "shingle long, id long, rest int"
    return (docs.dropna(subset=["doc_id"]).mapInArrow(first_shingles, schema)
            .repartition("shingle").sortWithinPartitions("shingle").mapInArrow(shown_twice, schema))


def _openings(cells: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Sets that may have a partner in another group by a shingle, and the sets that can be found by it.

    ``cells`` has ``shingle, id, rest, n, grp, members``, the last being about
    the size of the group.  A set asks for partners that are not larger than
    itself.
    """
    # a partner at least as large must be able to share enough from here on
    held = cells.where(enough(F.col("rest"), "n", "n"))
    groups = held.groupBy("shingle", F.col("grp").alias("other")).agg(
        F.min("n").alias("least"), F.max("n").alias("most"), F.max("rest").alias("most_rest"))
    smallest = F.greatest("least", F.ceil(F.col("n") * THRESHOLD / 100))
    opened = (cells.join(groups, "shingle").withColumn("smallest", smallest)
              .where((F.col("grp") != F.col("other")) & (F.col("smallest") <= F.least("n", "most"))
                     & enough(F.least("rest", "most_rest"), "n", "smallest"))
              .select("shingle", "other", "id", "n", "rest", "grp", "members"))
    partners = held.select("shingle", F.col("grp").alias("other"), F.col("id").alias("b"), F.col("n").alias("b_n"),
                           F.col("rest").alias("b_rest"), F.col("members").alias("b_members"))
    return opened, partners


def _partnered(opened: DataFrame, partners: DataFrame) -> DataFrame:
    return opened.join(partners, ["shingle", "other"]).where(
        (F.col("b_n") <= F.col("n")) & _sizes_fit("n", "b_n") & enough(F.least("rest", "b_rest"), "n", "b_n"))


def _trial_pairs(cells: DataFrame) -> DataFrame:
    """For every two groups with many pairs between them, up to ``TRIALS`` of these, those that may share most first."""
    opened, partners = _openings(cells)
    few = (partners.groupBy("shingle", "other", F.pmod(F.xxhash64("b", "shingle"), F.lit(LOTS)).alias("lot"))
           .agg(F.max(F.struct("b_rest", "b", "b_n", "b_members")).alias("p")).select("shingle", "other", "p.*"))
    return (_partnered(opened, few).where(F.col("members") * F.col("b_members") > TRIALS)
            .groupBy("grp", "other", F.pmod(F.xxhash64("id", "b"), F.lit(TRIALS)).alias("lot"))
            .agg(F.max(F.struct(F.least("rest", "b_rest") / (F.col("n") + F.col("b_n")), "id", "b")).alias("p"))
            .select(F.least("p.id", "p.b").alias("a"), F.greatest("p.id", "p.b").alias("b")).distinct())


def _group_pairs(cells: DataFrame) -> DataFrame:
    """Pairs across groups that the shingles shared with a group do not rule out."""
    return _partnered(*_openings(cells)).select(F.least("id", "b").alias("a"), F.greatest("id", "b").alias("b")).distinct()


def _merged_groups(members: DataFrame, links: DataFrame) -> DataFrame:
    """``grp, component``: the new name of each group that ``links`` between members join to another."""
    named = members.select("id", "grp")
    return connected_components(links.join(named.toDF("a", "a_grp"), "a").join(named.toDF("b", "b_grp"), "b")
                                .select(F.col("a_grp").alias("a"), F.col("b_grp").alias("b"))).toDF("grp", "component")


def _renamed(rows: DataFrame, merged: DataFrame) -> DataFrame:
    """``rows`` with the new names of merged groups in ``grp``."""
    return rows.join(merged, "grp", "left").withColumn("grp", F.coalesce("component", "grp")).select(*rows.columns)


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``doc_id, n_shingles, component_id``.

    ``component_id`` is the smallest id that links lead to, the document's own
    included.  Documents without words are linked with nothing.  Texts under
    one id count as one document; a document with a null id is linked with
    equal sets only, and has a null component if there are none.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    limit_batches(docs.sparkSession)
    sketched = stored(docs.mapInArrow(_sketch, from_arrow_schema(_SKETCH)), "sketches")
    sketches = sketched.where("n is not null")
    sets = stored(sketches.where("digest is not null").groupBy("digest")
                  .agg(F.min("doc_id").alias("id"), F.first("n").alias("n"), F.first("mins").alias("mins")), "shingle-sets")
    numbered = sets.dropna(subset=["id"])
    close = stored(similar_pairs(docs, _min_hash_pairs(numbered)), "close-pairs")
    groups = connected_components(close)
    sizes = groups.groupBy("component").agg(F.count("*").alias("members"))
    members = stored(numbered.join(groups.join(sizes, "component"), "id", "left").select(
        "id", "n", F.coalesce("component", "id").alias("grp"), F.coalesce("members", F.lit(1)).alias("members")), "members")
    prefixes = _prefixes(docs, _frequent_shingles(sketched.where("n is null")))
    cells = stored(prefixes.join(members, "id"), "matrix")
    # most groups that belong together are joined by a few trials, and need not be compared member by member
    merged = _merged_groups(members, similar_pairs(docs, _trial_pairs(cells)))
    members = stored(_renamed(members, merged), "members")
    merged = _merged_groups(members, similar_pairs(docs, _group_pairs(_renamed(cells, merged))))
    component = _renamed(members, merged).select("id", F.col("grp").alias("component")).distinct()
    by_digest = stored(sets.select("digest", "id").join(component, "id", "left").select("digest", "component"),
                       "set-components")
    return sketches.join(by_digest, "digest", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id"))


def without_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row, that of the smallest id, of each group of linked documents."""
    found = near_duplicates(docs, id_col, text_col)
    return without_ids(docs, found.where("doc_id <> component_id").select(F.col("doc_id").alias(id_col)), id_col)


def near_duplicate_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shingle count and group of every document."""
    return near_duplicates(read_table(spark, base_dir, "documents", ["doc_id", "text"]))
