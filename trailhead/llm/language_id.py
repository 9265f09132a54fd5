"""Language identification: multinomial naive Bayes over hashed character n-grams.

Training counts n-grams per language in Spark and keeps one small matrix of
log-probabilities (languages by ``SLOTS``), which every task holds in memory.
Scoring adds up matrix rows for all n-grams of the whole text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trailhead.llm.frames import limit_batches, text_function
from trailhead.session import read_table

#: n-grams are hashed to this many columns.
SLOTS = 1 << 16
ORDERS = (2, 3)
#: Texts are hashed in pieces of this many characters, so memory does not follow the longest text.
PIECE = 1 << 19
#: At most about this many labelled texts per language are used for training.
SAMPLE_PER_LANGUAGE = 25_000
UNDETERMINED = "und"

_LETTER = regex.compile(r"\p{L}")


def gram_slots(text: str) -> Iterator[np.ndarray]:
    """Slots of all n-grams of the lower-cased text, with one space before and after it."""
    padded = f" {text.lower()} "
    for start in range(0, len(padded), PIECE):
        # pieces overlap, so that no n-gram across a border is lost
        piece = padded[start:start + PIECE + max(ORDERS) - 1]
        codes = np.frombuffer(piece.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        for n in ORDERS:
            count = min(len(codes) - n + 1, PIECE)
            if count > 0:
                mixed = codes[:count] * np.uint32(n)
                for k in range(1, n):
                    mixed = mixed * np.uint32(0x01000193) ^ codes[k:count + k]
                yield (mixed * np.uint32(0x9E3779B1)) >> np.uint32(16)


@dataclass(frozen=True)
class LanguageModel:
    """Log-probabilities of n-gram slots (``SLOTS`` by languages) and of the languages themselves."""

    languages: tuple[str, ...]
    log_likelihood: np.ndarray
    log_prior: np.ndarray

    def predict(self, text: str | None) -> tuple[str, float]:
        """Most probable language and its posterior probability; ``und`` and 0 without any letter."""
        if not self.languages or text is None or not _LETTER.search(text):
            return UNDETERMINED, 0.0
        total = self.log_prior.copy()
        for slots in gram_slots(text):
            # a slot that occurs often in the piece is read from the matrix once
            counts = np.bincount(slots, minlength=SLOTS) if len(slots) > SLOTS else None
            total += self.log_likelihood[slots].sum(axis=0, dtype=np.float64) if counts is None \
                else counts @ self.log_likelihood
        best = int(np.argmax(total))
        return self.languages[best], float(1 / np.exp(total - total[best]).sum())


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One task's n-gram counts per language."""
    counts: dict[str, np.ndarray] = {}
    texts: dict[str, int] = {}
    for batch in batches:
        for language, text in zip(batch["lang"].to_pylist(), batch["text"], strict=True):
            seen = counts.setdefault(language, np.zeros(SLOTS, np.int64))
            texts[language] = texts.get(language, 0) + 1
            for slots in gram_slots(text.as_py()):
                seen += np.bincount(slots, minlength=SLOTS)
    for language, seen in counts.items():
        used = np.flatnonzero(seen)
        yield pa.RecordBatch.from_pydict({
            "lang": pa.array([language] * (len(used) + 1)),
            "slot": pa.array(np.append(used, -1), pa.int32()),
            "n": pa.array(np.append(seen[used], texts[language]), pa.int64())})


def train_language_model(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
                         sample_per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Fit on rows with a text and a label; rows without either are skipped.

    Languages with more than ``sample_per_language`` rows are sampled down to
    about that many.  The driver receives at most ``SLOTS`` counts per language.
    """
    limit_batches(labelled.sparkSession)
    rows = labelled.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).dropna()
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    sample = rows.sampleBy("lang", {k: min(1.0, sample_per_language / n) for k, n in sizes.items()}, seed=17)
    counted = (sample.mapInArrow(_count_grams, "lang string, slot int, n long")
               .groupBy("lang", "slot").agg(F.sum("n").alias("n")).toPandas())
    languages = tuple(sorted(counted["lang"].unique()))
    counts, texts = np.zeros((SLOTS, len(languages))), np.ones(len(languages))
    for i, language in enumerate(languages):
        own = counted[counted["lang"] == language]
        grams = own[own["slot"] >= 0]
        counts[grams["slot"], i] = grams["n"]
        texts[i] = own.loc[own["slot"] < 0, "n"].sum()
    smoothed = counts + 0.5
    return LanguageModel(languages, np.log(smoothed / smoothed.sum(axis=0)).astype(np.float32),
                         np.log(texts / max(texts.sum(), 1)))


def language_of(spark: SparkSession, model: LanguageModel) -> Callable[[str | Column], Column]:
    """Column function: struct of ``lang_pred`` and ``score`` for a text column."""
    shared = spark.sparkContext.broadcast(model)
    return text_function(lambda text: shared.value.predict(text), lang_pred=pa.string(), score=pa.float64())


def language_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every document, by a model that never saw the held-out quarter of them.

    A document is held out when ``crc32`` of its id, as text, leaves 2 on
    division by 4.
    """
    docs = read_table(spark, base_dir, "documents", ["doc_id", "text", "lang"])
    docs = docs.withColumn("held_out", F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False)))
    predict = language_of(spark, train_language_model(docs.where(~F.col("held_out"))))
    return docs.select("doc_id", "held_out", predict("text").alias("p")).select("doc_id", "held_out", "p.*")
