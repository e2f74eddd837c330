"""Exact top-k search by inner product with a Voronoi join.

Vectors get one more component that makes all norms equal, so the largest inner
product is the smallest distance.  Pivots part the space into cells (Lu et al.,
"Efficient Processing of k Nearest Neighbor Joins using MapReduce", 2012).
Summaries of the cells bound how far the k-th neighbour of a cell's queries can
be, and a data vector goes only to the cells of queries that it may serve.
There numpy solves the search exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlake.session import stored

PIVOTS = 64
# Vectors, and queries, that meet in one task, about.
CHUNK, QUERIES = 20_000, 10_000


def whole_vectors(table: DataFrame, id_column: str, vector: str, scale: int) -> DataFrame:
    """``id`` and ``vector`` with floor(scale * x) for each component x, as double.

    Leaves out null vectors and those with null or non-finite components.
    """
    values = F.transform(F.col(vector), lambda x: F.floor(x.cast("double") * scale).cast("double"))
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    return table.where(F.col(vector).isNotNull() & F.forall(vector, finite)).select(
        F.col(id_column).cast("long").alias("id"), values.alias("vector")
    )


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Rows of equal width; a shorter vector lacks nothing but zeros."""
    out = np.zeros((len(vectors), width))
    for row, vector in zip(out, vectors):
        row[: len(vector)] = vector
    return out


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores, ties to the smaller id."""
    if len(scores) > k:
        edge = np.partition(scores, len(scores) - k)[len(scores) - k]
        places = np.flatnonzero(scores >= edge)
    else:
        places = np.arange(len(scores))
    return places[np.lexsort((ids[places], -scores[places]))][:k]


class Cells:
    """Pivots in the space where all vectors have the norm ``longest``."""

    def __init__(self, pivots: pd.Series, width: int, longest: float):
        self.width, self.longest = width, longest
        self.pivots = self._raised(_matrix(pivots, width))
        self.apart = self._distances(self.pivots)

    def _raised(self, rows: np.ndarray) -> np.ndarray:
        return np.column_stack([rows, np.sqrt(np.maximum(self.longest**2 - (rows**2).sum(axis=1), 0))])

    def _distances(self, raised: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(2 * self.longest**2 - 2 * raised @ self.pivots.T, 0))

    def distances(self, vectors: pd.Series, queries: bool = False) -> np.ndarray:
        """Distance of each vector to each pivot.

        Queries are first scaled to the common norm, which leaves the order of
        their inner products as it is; a zero query is as far as can be.
        """
        rows = _matrix(vectors, self.width)
        if not queries:
            return self._distances(self._raised(rows))
        norms = np.sqrt((rows**2).sum(axis=1))
        rows *= (self.longest / np.maximum(norms, 1e-300))[:, None]
        found = self._distances(np.column_stack([rows, np.zeros(len(rows))]))
        found[norms == 0] = np.inf
        return found


def _placed(vectors: DataFrame, cells: Cells, queries: bool) -> DataFrame:
    """``vectors`` with their nearest pivot and the distance to it."""

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            distances = cells.distances(frame["vector"], queries)
            cell = distances.argmin(axis=1)
            yield frame.assign(cell=cell, distance=distances[np.arange(len(cell)), cell])

    return vectors.mapInPandas(place, "id long, vector array<double>, cell int, distance double")


def _groups(counts: dict[int, int], cells: Cells) -> tuple[dict[int, list[int]], int]:
    """Groups of cells for about ``QUERIES`` queries; a crowded cell is dealt to several."""
    groups: dict[int, list[int]] = {}
    group, held = 0, 0
    for cell in sorted(counts, key=lambda c: (cells.apart[min(counts)][c], c)):
        if held and held + counts[cell] > QUERIES:
            group, held = group + 1, 0
        parts = -(-counts[cell] // QUERIES)
        groups[cell] = list(range(group, group + parts))
        group, held = group + parts - 1, held + counts[cell] if parts == 1 else QUERIES
    return groups, group + 1


def _one_per_id(placed: DataFrame) -> DataFrame:
    if placed.groupBy("id").count().where("count > 1").isEmpty():
        return placed
    first = F.min(F.struct("vector", "cell", "distance")).alias("first")
    return stored(placed.groupBy("id").agg(first).select("id", "first.*"), "unique-vectors")


def top_matches(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query.

    Both tables have ``id`` (long) and ``vector`` (array of doubles that hold
    whole numbers, see ``whole_vectors``).  Returns ``query_id``, ``rank`` from
    1, ``vec_id`` and ``score`` (long); ties go to the smaller id.  A query
    never finds its own id; with fewer than ``k`` others it gets them all.
    Of rows with the same id only the one with the smallest vector counts.
    Vectors of other lengths are filled up with zeros.  Scores from 2**53 on
    are rounded to doubles.
    """
    spark = vectors.sparkSession
    result = "query_id long, vec_id long, score long"
    size, width, longest = vectors.select(
        F.count("*"), F.max(F.size("vector")),
        F.max(F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x))),
    ).first()
    query_width = queries.select(F.max(F.size("vector"))).first()[0]
    if not size or query_width is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    pivots = vectors.orderBy(F.xxhash64("id"), "id").limit(PIVOTS).toPandas()["vector"]
    cells = Cells(pivots, max(width, query_width, 1), max(longest, 1.0))
    data = _one_per_id(stored(_placed(vectors, cells, False), "vectors"))
    asked = _one_per_id(stored(_placed(queries, cells, True), "queries"))

    # Per cell: queries and their reach; data vectors nearest to the pivot.
    reach = {r["cell"]: (r["n"], r["far"]) for r in asked.groupBy("cell").agg(F.count("*").alias("n"), F.max("distance").alias("far")).collect()}
    nearest = data.selectExpr("cell", "distance", "row_number() over (partition by cell order by distance) as place")
    close = nearest.where(F.col("place") <= k + 1).toPandas()
    slack = 1e-6 * cells.longest  # for rounding
    limit = {}
    for cell, (_, far) in reach.items():
        # k others and the query itself lie within this distance of any query here.
        within = np.sort(far + cells.apart[cell, close["cell"]] + close["distance"].to_numpy())
        # A vector further from the pivot can't be among the first k.
        limit[cell] = far + within[k] + slack if len(within) > k else np.inf
    groups, count = _groups({c: n for c, (n, _) in reach.items()}, cells)
    limits = np.full((count, len(cells.pivots)), -1.0)
    for cell, members in groups.items():
        limits[members, cell] = limit[cell]
    chunks = -(-size // CHUNK)

    def deal(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            distances = cells.distances(frame["vector"])
            for group, bounds in enumerate(limits):
                wanted = frame[(distances <= bounds).any(axis=1)]
                yield pd.DataFrame({"group": group, "chunk": wanted["id"] % chunks, "id": wanted["id"], "vector": wanted["vector"]})

    def ask(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            group = [groups[c][i % len(groups[c])] for c, i in zip(frame["cell"], frame["id"])]
            for chunk in range(chunks):
                yield pd.DataFrame({"group": group, "chunk": chunk, "id": frame["id"], "vector": frame["vector"]})

    def solve(wanted: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        ids, rows = wanted["id"].to_numpy(), _matrix(wanted["vector"], cells.width)
        found = []
        for start in range(0, len(asking) if len(ids) else 0, 256):
            some = asking.iloc[start: start + 256]
            for query, scores in zip(some["id"], _matrix(some["vector"], cells.width) @ rows.T):
                others = scores if not (ids == query).any() else np.where(ids == query, -np.inf, scores)
                best = _best(others, ids, k)
                best = best[others[best] > -np.inf]
                found.append(pd.DataFrame({"query_id": query, "vec_id": ids[best], "score": np.clip(scores[best], -(2.0**62), 2.0**62).astype(np.int64)}))
        return pd.concat(found) if found else pd.DataFrame({c: np.zeros(0, np.int64) for c in ("query_id", "vec_id", "score")})

    dealt = "group long, chunk long, id long, vector array<double>"
    wanted = data.select("id", "vector").mapInPandas(deal, dealt).groupBy("group", "chunk")
    asking = asked.select("id", "vector", "cell").mapInPandas(ask, dealt).groupBy("group", "chunk")
    return (
        wanted.cogroup(asking)
        .applyInPandas(solve, result)
        .selectExpr("query_id", "cast(row_number() over (partition by query_id order by score desc, vec_id) as int) as rank", "vec_id", "score")
        .where(F.col("rank") <= k)
    )
