"""Order MinHash fingerprints: near when texts are near in edit distance.

Plain MinHash compares sets of k-mers and does not notice reordering. Here
each of ``SKETCHES`` hash orders picks the two smallest k-mers of a text, where
repeated k-mers count as different through their occurrence number. The two
are hashed in the order in which they stand in the text. Two texts agree in a
sketch only if they share both k-mers and their order.

K-mers are runs of three words. Words end at ASCII white space; words of more
than ``LONGEST`` bytes are cut, so that unspaced scripts have k-mers too. Only
the bytes around a cut decide on it, so an edit leaves the cuts elsewhere.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterline.llm.batches import map_rows, prepare
from meterline.session import materialize

SKETCHES = 64
WORDS = 3
LONGEST = 24
# A long word is cut where a hash is least among so many places on either side: every 7 bytes on average.
_REACH = 3
# Hashes computed at once for one text.
_STEP = 1 << 20
_SEEDS = np.random.default_rng(20240229).integers(1, 2**63, (SKETCHES, 1), np.uint64) * np.uint64(2) + np.uint64(1)
_ODD = [np.uint64(c) for c in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)]


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _ODD[0]
    return x ^ (x >> np.uint64(29))


def _pieces(word: bytes) -> list[bytes]:
    """A long word, cut before every four bytes whose hash is a local minimum.

    Repeated characters give a minimum each; there a cut every ``LONGEST`` bytes does.
    """
    codes = np.frombuffer(word, np.uint8).astype(np.uint32)
    hashes = codes[:-3] | codes[1:-2] << 8 | codes[2:-1] << 16 | codes[3:] << 24
    hashes = (hashes ^ hashes >> 15) * np.uint32(0x9E3779B1)
    hashes ^= hashes >> 16
    around = np.pad(hashes, _REACH, constant_values=2**32 - 1)
    least = hashes.copy()
    for i in range(2 * _REACH + 1):
        np.minimum(least, around[i : i + len(least)], out=least)
    cuts = np.flatnonzero(hashes == least)
    first = np.diff(cuts, prepend=-LONGEST) > _REACH
    # Places in a row of equal minima, counted from its first one.
    block = (cuts - np.maximum.accumulate(np.where(first, cuts, 0))) // LONGEST
    cuts = cuts[first | (np.diff(block, prepend=-1) != 0)]
    cuts = [0, *cuts[cuts > 0].tolist(), len(word)]
    return [word[i:j] for i, j in zip(cuts, cuts[1:])]


def fingerprint(text: str) -> bytes:
    """Two bytes for each sketch; a text without words gives zeros."""
    import xxhash

    words = text.encode("utf-8", "surrogatepass").split()
    if not words:
        return bytes(2 * SKETCHES)
    if len(max(words, key=len)) > LONGEST:
        words = [piece for w in words for piece in (_pieces(w) if len(w) > LONGEST else (w,))]
    hashed = xxhash.xxh64_intdigest
    units = np.array([hashed(w) for w in words], np.uint64)
    span = min(WORDS, len(units))
    kmers = np.zeros(len(units) - span + 1, np.uint64)
    for i in range(span):
        kmers = _mixed(kmers + units[i : i + len(kmers)])
    # Occurrence numbers: how many equal k-mers stand before each one.
    order = np.argsort(kmers, kind="stable")
    ranked = kmers[order]
    first = np.r_[True, ranked[1:] != ranked[:-1]]
    place = np.arange(len(kmers))
    occurrence = np.empty(len(kmers), np.uint64)
    occurrence[order] = place - np.maximum.accumulate(np.where(first, place, 0))
    numbered = _mixed(kmers + occurrence * _ODD[1])
    out = np.empty(SKETCHES, np.uint64)
    step = max(1, _STEP // len(kmers))
    for i in range(0, SKETCHES, step):
        keys = numbered * _SEEDS[i : i + step]
        keys ^= keys >> np.uint64(31)
        rows = np.arange(len(keys))
        one = keys.argmin(axis=1)
        keys[rows, one] = np.uint64(2**64 - 1)
        two = keys.argmin(axis=1) if len(kmers) > 1 else one
        out[i : i + step] = _mixed(_mixed(kmers[np.minimum(one, two)]) + kmers[np.maximum(one, two)] * _ODD[2])
    return (out >> np.uint64(48)).astype("<u2").tobytes()


def likeness(one: bytes, other: bytes) -> float:
    """Share of sketches in which two fingerprints agree."""
    return float((np.frombuffer(one, "<u2") == np.frombuffer(other, "<u2")).mean())


def fingerprints(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (binary) of every row, in place; null texts count as empty."""

    def start():
        def work(batch):
            found = [fingerprint(t or "") for t in batch.column("text").to_pylist()]
            return [batch.column("doc_id"), pa.array(found, pa.binary())]

        return work

    return map_rows(docs.select(F.col("doc_id").cast("long"), "text"), start, "doc_id long, fingerprint binary")


_EDITS = (
    "doc_id long, n_chars long, edited_sha256 binary, fingerprint binary, edited_fingerprint binary, "
    "near_edited double, near_next double"
)
_NAMES = [part.split()[0] for part in _EDITS.split(", ")]


def _edit(doc_id, text: str, mark: bytes, following: str, following_mark: bytes) -> tuple:
    """Compare a text with itself after its last third became the start of the following text."""
    moved = len(text) // 3
    edited = text[: len(text) - moved] + following[:moved]
    edited_mark = fingerprint(edited)
    digest = hashlib.sha256(edited.encode("utf-8", "surrogatepass")).digest()
    return (
        doc_id, len(text), digest, mark, edited_mark, likeness(mark, edited_mark), likeness(mark, following_mark)
    )


def edit_report(docs: DataFrame) -> DataFrame:
    """How fingerprints respond to an edit of known size, for every row.

    Each text is compared with its edited form, whose last third is replaced by
    the start of the next text in descending ``doc_id`` order (after the last
    comes the first), and with that next text. Null texts count as empty, null
    ids come last, and rows with one id follow by text. Texts are dealt once,
    by ranges of ``doc_id``; a range's last row waits in a staged table and
    meets the next range's first row there.
    """
    prepare(docs.sparkSession)
    down = [F.col("doc_id").desc_nulls_last(), F.col("text")]
    dealt = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")).repartitionByRange(down[0])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        first = last = None
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                row = doc_id, text, fingerprint(text)
                if last:
                    rows.append((*_edit(*last, *row[1:]), None, None, None))
                first, last = first or row, row
            if rows:
                yield _batch(rows, [*_NAMES, "part", "first_text", "last_text"])
        if last:
            edge = (last[0], *[None] * (len(_NAMES) - 1), TaskContext.get().partitionId(), first[1], last[1])
            yield _batch([edge], [*_NAMES, "part", "first_text", "last_text"])

    found = materialize(
        dealt.sortWithinPartitions(*down).mapInArrow(run, f"{_EDITS}, part int, first_text string, last_text string"),
        "order_minhash_edits",
    )
    # One row for each range.
    edges = found.where("part is not null").select("doc_id", "part", "first_text", "last_text")
    by_part = Window.orderBy("part")
    opening = F.first("first_text").over(by_part.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    met = edges.select("doc_id", "last_text", F.coalesce(F.lead("first_text").over(by_part), opening).alias("following"))

    def run_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                _edit(doc_id, text, fingerprint(text), following, fingerprint(following))
                for doc_id, text, following in zip(*[c.to_pylist() for c in batch.columns])
            ]
            if rows:
                yield _batch(rows, _NAMES)

    return found.where("part is null").select(*_NAMES).unionByName(met.mapInArrow(run_edges, _EDITS))


def _batch(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    kinds = {
        "doc_id": pa.int64(), "n_chars": pa.int64(), "near_edited": pa.float64(), "near_next": pa.float64(),
        "part": pa.int32(), "first_text": pa.string(), "last_text": pa.string(),
    }
    columns = [pa.array(values, kinds.get(name, pa.binary())) for name, values in zip(names, zip(*rows))]
    return pa.RecordBatch.from_arrays(columns, names=names)
