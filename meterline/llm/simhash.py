"""Near duplicates by 64-bit SimHash, searched through bit counts of segments.

A fingerprint's 32 two-bit segments are replaced by their bit counts. Two
fingerprints whose counts differ by more than ``k`` in total (Manhattan
distance) differ in more than ``k`` bits, so the counts can be searched first.
Counts are kept in unary (``01`` for one bit, ``11`` for two), which makes the
Manhattan distance a plain count of differing bits.

The search is a range join on a grid. The 32 counts are dealt to ``k + 4``
axes. Points at a distance of ``k`` or less agree on four axes at least, so
each point enters one cell for every choice of four axes, and only points of
one cell are compared: first by Manhattan distance, then bit by bit.

In a cell links are followed, not listed: a point takes along all points near
it that no other has reached, so a cell of ``n`` points gives at most
``n - 1`` links and a crowd of near copies does not give all its pairs. A cell
with more than ``CELL_ROWS`` points is dealt to blocks, and every two blocks
meet in a task of their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterline.llm.batches import map_rows, prepare
from meterline.llm.components import components
from meterline.session import materialize

MAX_BITS = 4
SHINGLE_WORDS = 4
CELL_ROWS = 4096
# More axes make cells smaller, so that chance meetings stay few in a large corpus, but also more numerous.
AXES_ALIKE = 4
_SEGMENTS = 32
_LOW = 0x5555555555555555


def fingerprint(text: str, words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text's word shingles as a signed 64-bit integer."""
    import xxhash

    units = text.encode("utf-8", "surrogatepass").lower().split()  # bytes: only A-Z and ASCII space count
    if not units:
        return 0
    joined, hashed = b" ".join(units), xxhash.xxh64_intdigest
    ends = np.cumsum([len(u) + 1 for u in units])
    starts = (ends - [len(u) + 1 for u in units]).tolist()
    last = (ends[min(words, len(units)) - 1 :] - 1).tolist()
    hashes = np.array([hashed(joined[i:j], 42) for i, j in zip(starts, last)], "<u8")
    counts = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 4096):
        bits = np.unpackbits(hashes[i : i + 4096].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (signed 64-bit) of every row; null texts count as empty (zero)."""

    def start():
        def work(batch):
            found = [fingerprint(t or "", words) for t in batch.column("text").to_pylist()]
            return [batch.column("doc_id"), pa.array(found, pa.int64())]

        return work

    ids = docs.schema["doc_id"].dataType.simpleString()
    return map_rows(docs.select("doc_id", "text"), start, f"doc_id {ids}, fingerprint long")


def segment_counts(value: Column) -> Column:
    """Bit counts of the two-bit segments, in unary."""
    low, high = value.bitwiseAND(F.lit(_LOW)), F.shiftrightunsigned(value, 1).bitwiseAND(F.lit(_LOW))
    return low.bitwiseOR(high).bitwiseOR(F.shiftleft(low.bitwiseAND(high), 1))


def _cell_masks(max_bits: int) -> list[int]:
    """For each choice of four axes, the bits of their segments, as signed integers."""
    axes = [0] * (max_bits + AXES_ALIKE)
    for s in range(_SEGMENTS):
        axes[s % len(axes)] |= 3 << 2 * s
    masks = [sum(chosen) for chosen in combinations(axes, AXES_ALIKE)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _follow(points: np.ndarray, counts: np.ndarray, max_bits: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links that join what can be reached among ``points``, each point being reached once."""
    found, left, queue = [], np.arange(1, len(points)), [0]
    while len(left):
        if not queue:
            queue, left = [int(left[0])], left[1:]
        at = queue.pop()
        near = np.bitwise_count(counts[left] ^ counts[at]) <= max_bits
        near[near] = np.bitwise_count(points[left[near]] ^ points[at]) <= max_bits
        reached = left[near]
        if len(reached):
            found.append((np.full(len(reached), points[at]), points[reached]))
            queue += reached.tolist()
            left = left[~near]
    return found


def _links_in(keys: np.ndarray, points: np.ndarray, counts: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links inside each run of equal keys."""
    starts = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]).any(axis=1)])
    sizes = np.diff(np.r_[starts, len(keys)])
    two = starts[sizes == 2]
    two = two[np.bitwise_count(counts[two] ^ counts[two + 1]) <= max_bits]
    two = two[np.bitwise_count(points[two] ^ points[two + 1]) <= max_bits]
    found = [(points[two], points[two + 1])]
    for i, n in zip(starts[sizes > 2].tolist(), sizes[sizes > 2].tolist()):
        found += _follow(points[i : i + n], counts[i : i + n], max_bits)
    return np.concatenate([a for a, _ in found]), np.concatenate([b for _, b in found])


def links(points: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints reachable in steps of ``max_bits`` or fewer bits."""
    prepare(points.sparkSession)
    counts = segment_counts(F.col("point"))
    choices = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(m).alias("m")) for i, m in enumerate(_cell_masks(max_bits))])
    cells = points.select("point", counts.alias("counts"), F.explode(choices).alias("c")).select(
        F.xxhash64("c.i", F.col("counts").bitwiseAND(F.col("c.m"))).alias("cell"), "point", "counts"
    )
    shared = materialize(cells.groupBy("cell").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "simhash_cells")
    blocks = F.ceil(F.col("n") / CELL_ROWS).cast("int")
    own = F.pmod(F.xxhash64("point"), blocks).cast("int")
    dealt = (
        cells.join(shared.hint("merge"), "cell")  # grows with the corpus: one plan for every size
        .select("cell", "point", "counts", own.alias("own"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
        .select("cell", F.least("own", "other").alias("x"), F.greatest("own", "other").alias("y"), "point", "counts")
        .repartition("cell", "x", "y")
        .sortWithinPartitions("cell", "x", "y")
    )

    def pair_batch(a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], names=["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, rest = np.zeros((0, 3), np.int64), np.zeros((0, 2), np.uint64)
        for batch in batches:
            columns = [c.to_numpy(zero_copy_only=False).astype(np.int64) for c in batch.columns]
            keys = np.concatenate([keys, np.stack(columns[:3], axis=1)])
            rest = np.concatenate([rest, np.stack(columns[3:], axis=1).view(np.uint64)])
            if not len(keys):
                continue
            # The last run may go on in the next batch.
            other = np.flatnonzero((keys != keys[-1]).any(axis=1))
            done = int(other[-1]) + 1 if len(other) else 0
            if done:
                a, b = _links_in(keys[:done], rest[:done, 0], rest[:done, 1], max_bits)
                yield pair_batch(a, b)
                keys, rest = keys[done:], rest[done:]
        if len(keys):
            a, b = _links_in(keys, rest[:, 0], rest[:, 1], max_bits)
            yield pair_batch(a, b)

    return dealt.mapInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Fingerprint and component of every row: ``doc_id``, ``fingerprint`` (signed), ``component_id``.

    Rows are linked when their fingerprints differ in ``max_bits`` or fewer
    bits; ``component_id`` is the smallest ``doc_id`` reachable over links.
    Equal fingerprints are compared once, whatever their number. Null, empty
    and blank texts share the fingerprint zero. Repeated rows stay repeated; a
    null ``doc_id`` never names a component unless it has no other. Ids may be
    of any type that has an order.
    """
    if not 0 <= max_bits <= 8:
        raise ValueError("max_bits must be from 0 to 8")
    marked = materialize(fingerprints(docs, words), "simhash_fingerprints")
    points = materialize(
        marked.groupBy(F.col("fingerprint").alias("point")).agg(F.min("doc_id").alias("first_id")), "simhash_points"
    )
    roots = components(links(points.select("point"), max_bits))
    rooted = materialize(
        points.join(roots, points.point == roots.node, "left").select(
            "point", "first_id", F.coalesce("root", "point").alias("root")
        ),
        "simhash_roots",
    )
    named = materialize(rooted.groupBy("root").agg(F.min("first_id").alias("component_id")), "simhash_components")
    of_point = materialize(rooted.join(named, "root").select("point", "component_id"), "simhash_components")
    return marked.join(of_point, marked.fingerprint == of_point.point).select("doc_id", "fingerprint", "component_id")
