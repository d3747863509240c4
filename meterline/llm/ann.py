"""Approximate nearest neighbours by cosine: one navigable small-world graph per shard.

Vectors are dealt to shards of bounded size. In a shard every vector is linked
to near vectors of its layer; upper layers hold ever fewer vectors and lead a
search to the right region of the lowest. A graph is stored as one flat array
of neighbour numbers. A query searches all shards and the best of their results
are merged, with scores computed anew in double precision.
"""

from __future__ import annotations

from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterline.llm.batches import prepare
from meterline.session import materialize

SHARD_ROWS = 8_192
QUERY_ROWS = 4_096
LINKS = 16
BUILD_WIDTH = 64
SEARCH_WIDTH = 96
_SEED = 7


class Graph:
    """A layered graph over unit vectors; layer 0 has up to ``2 * LINKS`` neighbours a vector."""

    def __init__(self, vectors: np.ndarray):
        self.unit = (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)
        self.near: list[list[list[int]]] = []  # by vector, then by layer
        self.entry = 0

    def build(self) -> Graph:
        draws = np.random.default_rng(_SEED).random(len(self.unit))
        for i, height in enumerate((-np.log(1 - draws) / np.log(LINKS)).astype(int).tolist()):
            self._insert(i, height)
        return self

    def _insert(self, i: int, height: int) -> None:
        self.near.append([[] for _ in range(height + 1)])
        if i == 0:
            return
        query, top = self.unit[i], len(self.near[self.entry]) - 1
        starts = self._descend(query, height)
        for layer in range(min(height, top), -1, -1):
            found = self._search(query, starts, BUILD_WIDTH, layer)
            self.near[i][layer] = chosen = self._spread(found, LINKS)
            most = LINKS if layer else 2 * LINKS
            for j in chosen:
                links = self.near[j][layer]
                links.append(i)
                if len(links) > most:
                    apart = 1 - self.unit[links] @ self.unit[j]
                    self.near[j][layer] = self._spread(sorted(zip(apart.tolist(), links)), most)
            starts = found
        if height > top:
            self.entry = i

    def _descend(self, query: np.ndarray, layer: int) -> list[tuple[float, int]]:
        """The nearest vector found above ``layer``."""
        best = [(1 - float(self.unit[self.entry] @ query), self.entry)]
        for above in range(len(self.near[self.entry]) - 1, layer, -1):
            best = self._search(query, best, 1, above)
        return best

    def _search(self, query: np.ndarray, starts: list[tuple[float, int]], width: int, layer: int) -> list[tuple[float, int]]:
        """The ``width`` nearest vectors reached from ``starts``, nearest first."""
        seen = bytearray(len(self.unit))
        queue, best = [], []  # best holds negated distances: the farthest is on top
        for d, i in starts:
            seen[i] = 1
            heappush(queue, (d, i))
            heappush(best, (-d, i))
        while len(best) > width:
            heappop(best)
        while queue:
            d, i = heappop(queue)
            if d > -best[0][0] and len(best) >= width:
                break
            fresh = [j for j in self.near[i][layer] if not seen[j]]
            if not fresh:
                continue
            for j, d in zip(fresh, (1 - self.unit[fresh] @ query).tolist()):
                seen[j] = 1
                if len(best) < width or d < -best[0][0]:
                    heappush(queue, (d, j))
                    heappush(best, (-d, j))
                    if len(best) > width:
                        heappop(best)
        return sorted((-d, i) for d, i in best)

    def _spread(self, found: list[tuple[float, int]], most: int) -> list[int]:
        """Near vectors in different directions; the nearest others fill what is left."""
        if len(found) <= most // 2:
            return [i for _, i in found]
        numbers = [i for _, i in found]
        between = 1 - self.unit[numbers] @ self.unit[numbers].T
        closest, chosen, passed = np.full(len(found), np.inf, np.float32), [], []
        for at, (d, i) in enumerate(found):
            if len(chosen) == most:
                break
            if d <= closest[at]:
                chosen.append(i)
                np.minimum(closest, between[at], out=closest)
            else:
                passed.append(i)
        return chosen + passed[: most - len(chosen)]

    def search(self, query: np.ndarray, width: int = SEARCH_WIDTH) -> list[int]:
        """Numbers of about the ``width`` nearest vectors to a unit vector."""
        return [i for _, i in self._search(query, self._descend(query, 0), width, 0)]

    def flat(self) -> tuple[np.ndarray, np.ndarray]:
        """Layers of each vector, and for each vector and layer the number of neighbours and the neighbours."""
        heights = np.array([len(layers) for layers in self.near], np.int32)
        return heights, np.array([x for layers in self.near for links in layers for x in (len(links), *links)], np.int32)

    @classmethod
    def load(cls, vectors: np.ndarray, heights: np.ndarray, neighbours: np.ndarray) -> Graph:
        graph, flat, at = cls(vectors), neighbours.tolist(), 0
        for height in heights.tolist():
            layers = []
            for _ in range(height):
                layers.append(flat[at + 1 : at + 1 + flat[at]])
                at += 1 + flat[at]
            graph.near.append(layers)
        graph.entry = int(heights.argmax())
        return graph


_INDEX = "dim int, shard int, ids binary, vectors binary, heights binary, neighbours binary"


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` (doubles) of rows that have a direction: no null, non-finite or all-zero ones."""
    v = F.col("embedding").cast("array<double>")
    finite = F.forall(v, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return vectors.select(F.col("vec_id").cast("long"), v.alias("embedding")).where(
        finite & F.exists("embedding", lambda x: x != 0) & F.col("vec_id").isNotNull()
    )


def index(vectors: DataFrame, k: int = 5, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """One row per shard with its graph, stored; every usable row can be found.

    Of equal vectors, only the ``k + 1`` smallest ids can be among any ``k``
    nearest, so only they enter a graph. Vectors of different lengths go to
    different shards.
    """
    prepare(vectors.sparkSession)
    place = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    rows = materialize(
        usable(vectors).withColumn("place", place).where(F.col("place") <= k + 1)
        .select("vec_id", "embedding", F.size("embedding").alias("dim")),
        "ann_vectors",
    )
    shards = rows.groupBy("dim").agg(F.ceil(F.count(F.lit(1)) / shard_rows).cast("int").alias("shards"))
    dealt = rows.join(shards, "dim").withColumn("shard", F.pmod(F.xxhash64("vec_id"), "shards").cast("int"))

    def build(table: pa.Table) -> pa.Table:
        table = table.sort_by("vec_id")
        vectors = _matrix(table.column("embedding"), table.column("dim")[0].as_py())
        heights, neighbours = Graph(vectors).build().flat()
        arrays = [table.column("vec_id").to_numpy(), vectors, heights, neighbours]
        names = ["ids", "vectors", "heights", "neighbours"]
        return pa.table(
            {c: table.column(c)[:1] for c in ("dim", "shard")} | {n: pa.array([a.tobytes()]) for n, a in zip(names, arrays)}
        )

    # By range, shards are dealt evenly to tasks; by hash, one task could get several.
    columns = dealt.select("dim", "shard", "vec_id", "embedding").repartitionByRange("dim", "shard")
    return materialize(columns.groupBy("dim", "shard").applyInArrow(build, _INDEX), "ann_index")


def _matrix(column: pa.ChunkedArray, dim: int) -> np.ndarray:
    return np.concatenate([c.flatten().to_numpy() for c in column.chunks]).reshape(-1, dim)


def search(graphs: DataFrame, queries: DataFrame, k: int = 5, width: int = SEARCH_WIDTH) -> DataFrame:
    """The ``k`` nearest vectors found for each row of ``queries``, without the row itself.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the cosine
    in double precision; ties go to the smaller ``vec_id``. Queries meet each
    shard in blocks of about ``QUERY_ROWS``. Unusable queries get no rows.
    """
    asked = usable(queries).withColumn("dim", F.size("embedding"))
    blocks = asked.groupBy("dim").agg(F.ceil(F.count(F.lit(1)) / QUERY_ROWS).cast("int").alias("blocks"))
    shards = graphs.select("dim", "shard").join(blocks, "dim")
    left = asked.join(shards, "dim").withColumn("block", F.pmod(F.xxhash64("vec_id"), "blocks").cast("int"))
    right = graphs.join(blocks, "dim").withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))

    def run(queries: pa.Table, graph: pa.Table) -> pa.Table:
        found = {"query_id": [], "vec_id": [], "score": []}
        if queries.num_rows and graph.num_rows:
            row = graph.slice(0, 1).to_pylist()[0]
            ids = np.frombuffer(row["ids"], np.int64)
            vectors = np.frombuffer(row["vectors"]).reshape(len(ids), -1)
            layers = [np.frombuffer(row[c], np.int32) for c in ("heights", "neighbours")]
            graph, norms = Graph.load(vectors, *layers), np.linalg.norm(vectors, axis=1)
            asked = _matrix(queries.column("embedding"), row["dim"])
            for query_id, query in zip(queries.column("vec_id").to_pylist(), asked):
                norm = np.linalg.norm(query)
                near = np.array(graph.search((query / norm).astype(np.float32), max(width, k + 1)))
                near = near[ids[near] != query_id]
                scores = vectors[near] @ query / (norms[near] * norm)
                best = np.lexsort((ids[near], -scores))[:k]
                found["query_id"] += [query_id] * len(best)
                found["vec_id"] += ids[near[best]].tolist()
                found["score"] += scores[best].tolist()
        return pa.table(found, pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())]))

    keys = ["dim", "shard", "block"]
    found = (
        left.select(*[F.col(c).alias(f"query_{c}") for c in keys], "vec_id", "embedding")
        .groupBy(*[f"query_{c}" for c in keys])
        .cogroup(right.select(*keys, "ids", "vectors", "heights", "neighbours").groupBy(*keys))
        .applyInArrow(run, "query_id long, vec_id long, score double")
    )
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.select("query_id", place.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)
