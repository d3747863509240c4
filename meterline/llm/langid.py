"""Language identification by rank-order profiles of letter n-grams.

A language's profile lists its most frequent n-grams in order of frequency.
A text's most frequent n-grams are ranked the same way, and the out-of-place
distance adds up how far each stands from its place in the profile; an n-gram
that the profile lacks counts as far as a profile is long. The language with
the smallest distance wins.

N-grams are one to three characters of lower-case letters, any other
characters between them counting as one space.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ArrowUDFType

from meterline.llm.batches import prepare, release_memory

PROFILE_SIZE = 400
UNKNOWN = "und"
# Distinct n-grams a learning task holds before it passes its counts on.
_HELD_GRAMS = 1_000_000


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Each code point's own number if it is a letter, else 0."""
    return np.array([c if chr(c).isalpha() else 0 for c in range(0x110000)], np.uint64)


def grams(text: str) -> np.ndarray:
    """Every n-gram of a text as a number: 21 bits a character, 0 for a space; none without letters."""
    codes = _letters()[np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), "<u4")]
    codes = np.concatenate([[np.uint64(0)], codes, [np.uint64(0)]])
    codes = codes[np.r_[True, (codes[1:] > 0) | (codes[:-1] > 0)]]
    if len(codes) < 3:
        return codes[:0]
    shift = np.uint64(21)
    pairs = codes[:-1] << shift | codes[1:]
    return np.concatenate([codes[codes > 0], pairs, pairs[:-1] << shift | codes[2:]])


def top_grams(text: str, size: int = PROFILE_SIZE) -> np.ndarray:
    """The most frequent n-grams in order; ties go to the smaller number."""
    found, counts = np.unique(grams(text), return_counts=True)
    return found[np.argsort(-counts, kind="stable")[:size]]


def learn(examples: DataFrame, size: int = PROFILE_SIZE) -> dict[str, list[int]]:
    """Profiles from all rows of ``examples`` (text, lang) that have a language.

    N-grams are counted in every task and summed per language; only the
    profiles, ``size`` numbers a language, come to the driver.
    """
    prepare(examples.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            texts: dict[str, list[str]] = {}
            for text, lang in zip(batch.column("text").to_pylist(), batch.column("lang").to_pylist()):
                texts.setdefault(lang, []).append(text)
            for lang, some in texts.items():
                # Two spaces of other characters keep texts apart: they collapse to one space.
                found, counts = np.unique(grams("\n".join(some)), return_counts=True)
                if lang in held:
                    found, place = np.unique(np.concatenate([held[lang][0], found]), return_inverse=True)
                    counts = np.bincount(place, np.concatenate([held[lang][1], counts])).astype(np.int64)
                held[lang] = found, counts
            if sum(len(g) for g, _ in held.values()) > _HELD_GRAMS:
                yield from map(_counted, held.items())
                held = {}
        yield from map(_counted, held.items())
        release_memory()

    counted = examples.where("text is not null and lang is not null").select("text", "lang")
    totals = counted.mapInArrow(run, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    rows = totals.withColumn("place", place).where(F.col("place") <= size).select("lang", "place", "gram").collect()
    profiles: dict[str, list[int]] = {}
    for lang, _, gram in sorted(rows):
        profiles.setdefault(lang, []).append(gram)
    return profiles


def _counted(item: tuple[str, tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    lang, (found, counts) = item
    return pa.RecordBatch.from_pydict(
        {"lang": pa.array([lang] * len(found), pa.string()), "gram": found.astype(np.int64), "n": counts.astype(np.int64)}
    )


class Profiles:
    """Compares texts with every language's profile at once."""

    def __init__(self, profiles: dict[str, list[int]], size: int = PROFILE_SIZE):
        self.names, self.size = sorted(profiles), size
        self.known = np.unique(np.array([g for p in profiles.values() for g in p], np.uint64))
        self.places = np.full((len(self.names), len(self.known)), size, np.int64)
        for row, name in zip(self.places, self.names):
            row[np.searchsorted(self.known, np.array(profiles[name], np.uint64))] = np.arange(len(profiles[name]))

    def predict(self, text: str) -> tuple[str, float]:
        """The nearest language and how clearly it leads, from 0 to 1."""
        top = top_grams(text, self.size)
        if not len(top) or not self.names:
            return UNKNOWN, 0.0
        at = np.minimum(np.searchsorted(self.known, top), len(self.known) - 1)
        there = self.known[at] == top
        apart = np.abs(self.places[:, at[there]] - np.flatnonzero(there))
        apart = np.where(self.places[:, at[there]] == self.size, self.size, apart).sum(axis=1)
        apart = (apart + self.size * np.count_nonzero(~there)) / (self.size * len(top))
        best = int(apart.argmin())
        second = np.partition(apart, 1)[1] if len(apart) > 1 else 1.0
        return self.names[best], float(1 - apart[best] / second) if second else 0.0


def language(spark: SparkSession, profiles: dict[str, list[int]], size: int = PROFILE_SIZE) -> Callable[[Column], Column]:
    """A function from a text column to ``lang_pred`` and ``score``; only the text goes to Python."""
    prepare(spark)
    shared = spark.sparkContext.broadcast(profiles)

    def find(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = Profiles(shared.value, size)
        for some in texts:
            found = [known.predict(t or "") for t in some.to_pylist()]
            columns = [pa.array([n for n, _ in found], pa.string()), pa.array([s for _, s in found], pa.float64())]
            yield pa.StructArray.from_arrays(columns, names=["lang_pred", "score"])
        release_memory()

    # Else a filter on the result would look at every text a second time, in another Python process.
    return F.arrow_udf(find, "lang_pred string, score double", ArrowUDFType.SCALAR_ITER).asNondeterministic()


def predict(docs: DataFrame, profiles: dict[str, list[int]], size: int = PROFILE_SIZE) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to ``docs``, in place.

    Null texts and texts without a letter get ``und`` and 0. The text alone is
    looked at; a very long one takes about 50 bytes of memory a character.
    Columns of these names that ``docs`` already has are replaced.
    """
    row = F.struct(*[F.col(c) for c in docs.columns if c not in ("lang_pred", "score")])
    found = language(docs.sparkSession, profiles, size)(F.col("text"))
    return docs.select(row.alias("row"), found.alias("found")).select("row.*", "found.*")
