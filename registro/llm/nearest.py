"""Nearest neighbours by inner product, with an inverted multi-index.

Each half of a vector has its own few centroids; a pair of them is a cell, so a few
centroids make very many cells.  A query visits cells by the summed distance of its
halves to the two centroids, nearest first, and compares itself with what lies there.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from registro.llm.arrays import column, flat, lists, run_bounds
from registro.sources.storage import shared_folder

NEIGHBOURS = 20
# The centroids are fitted on about this many vectors, whatever the number of all.
FITTED_ON = 20_000
# Vectors in a cell on average, and the most centroids that a half can have.
IN_A_CELL, MOST_CENTROIDS = 32, 1024
# How far queries have to go is measured on about this many of them, against all vectors.
MEASURED_ON = 200
# Share of the true neighbours that those find.
RECALL = 0.96
# Numbers in the vectors of a region, which is what a task compares, and queries that it takes.
REGION_VALUES, REGION_QUERIES = 1 << 21, 8192
# Products of vectors that differ by less may be equal, but for rounding.
ROUNDING = 1e-12

FOUND = "query_id long, vec_id long, score double"


def matrix(batch: pa.RecordBatch | pa.Table, name: str = "embedding") -> np.ndarray:
    values, sizes = flat(batch, name)
    return values.astype(float).reshape(len(sizes), -1)


def _wider(df: DataFrame, added: str) -> StructType:
    return StructType(df.schema.fields + StructType.fromDDL(added).fields)


def _fit(points: np.ndarray, centroids: int, rng: np.random.Generator) -> np.ndarray:
    """K-means, started from different points."""
    points = points[np.sort(np.unique(points, axis=0, return_index=True)[1])]
    found = points[rng.permutation(len(points))[:centroids]]
    for _ in range(10):
        nearest = _distances(points, found).argmin(1)
        members = np.bincount(nearest, minlength=len(found))
        sums = np.zeros_like(found)
        np.add.at(sums, nearest, points)
        found = np.where(members[:, None] > 0, sums / np.maximum(members, 1)[:, None], found)
    return found


def _distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distances, less the square of each point, which is the same for all centroids."""
    return (centroids**2).sum(1) - 2 * points @ centroids.T


@dataclass
class MultiIndex:
    """The centroids of both halves and how many vectors each cell has, which is all that
    tasks need to know: at most ``MOST_CENTROIDS`` squared numbers.

    ``longest`` is the greatest length of a vector.  Every vector gets one more number
    that makes it as long as that, and queries a zero there: then the nearest vectors are
    those with the largest inner product."""

    longest: float
    first: np.ndarray
    second: np.ndarray
    members: np.ndarray | None = None
    depth: int = 0
    region_rows: int = 1

    def distances(self, x: np.ndarray, queries: bool = False) -> tuple[np.ndarray, np.ndarray]:
        more = np.zeros(len(x)) if queries else np.sqrt(np.maximum(self.longest**2 - (x**2).sum(1), 0))
        x, cut = np.column_stack([x, more]), self.first.shape[1]
        return _distances(x[:, :cut], self.first), _distances(x[:, cut:], self.second)

    def cells(self, x: np.ndarray) -> np.ndarray:
        a, b = self.distances(x)
        return a.argmin(1) * len(self.second) + b.argmin(1)

    def visits(self, a: np.ndarray, b: np.ndarray, depth: int) -> list[int]:
        """Cells that hold vectors, by summed distance, until they hold ``depth`` of them."""
        by_a, by_b = a.argsort(kind="stable"), b.argsort(kind="stable")
        a, b = a[by_a].tolist(), b[by_b].tolist()
        waiting, found, seen = [(a[0] + b[0], 0, 0)], [], 0
        while waiting and seen < depth:
            _, i, j = heapq.heappop(waiting)
            cell = int(by_a[i]) * len(b) + int(by_b[j])
            if self.members[cell]:
                found.append(cell)
                seen += int(self.members[cell])
            if j + 1 < len(b):
                heapq.heappush(waiting, (a[i] + b[j + 1], i, j + 1))
            if j == 0 and i + 1 < len(a):
                heapq.heappush(waiting, (a[i + 1] + b[0], i + 1, 0))
        return found


def _with_cells(index):
    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(index.value.cells(matrix(batch)))], names=[*batch.schema.names, "cell"])

    return cells


def _best(queries: np.ndarray, ids: np.ndarray, scores: np.ndarray, keep: int) -> np.ndarray:
    """Places of each query's ``keep`` best entries, ties to smaller ids."""
    order = np.lexsort((ids, -scores, queries))
    bounds = run_bounds(queries[order])
    return order[np.arange(len(order)) - np.repeat(bounds[:-1], np.diff(bounds)) < keep]


def _compare_all(asked, keep: int):
    """The nearest vectors of a few queries within each batch."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_ids, queries = asked.value
        for batch in batches:
            if batch.num_rows:
                ids, cells, scores = column(batch, "vec_id"), column(batch, "cell"), queries @ matrix(batch).T
                scores[query_ids[:, None] == ids] = -np.inf
                at = np.argpartition(-scores, min(keep, len(ids)) - 1)[:, :keep]
                query = np.repeat(np.arange(len(queries)), at.shape[1])
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (query, cells[at.ravel()], scores[query, at.ravel()])], names=["query", "cell", "score"])

    return compare


def _needed_depth(index: MultiIndex, entries: DataFrame, asked: tuple[np.ndarray, np.ndarray], keep: int, recall: float) -> int:
    """How many vectors a query has to visit to meet ``recall`` of its true neighbours."""
    sent = entries.sparkSession.sparkContext.broadcast(asked)
    best = Window.partitionBy("query").orderBy(F.desc("score"))
    found = entries.mapInArrow(_compare_all(sent, keep), "query long, cell long, score double")
    found = found.withColumn("_rank", F.row_number().over(best)).where(f"_rank <= {keep} and score > double('-infinity')").select("query", "cell").collect()
    a, b = index.distances(asked[1], queries=True)
    cells: dict[int, list[int]] = {}
    for query, cell in found:
        cells.setdefault(query, []).append(cell)
    needed = []
    for query, wanted in cells.items():
        order = (a[query][:, None] + b[query]).ravel().argsort(kind="stable")
        met = np.empty(len(order), np.int64)
        met[order] = np.cumsum(index.members[order])
        needed += met[wanted].tolist()
    return int(np.quantile(needed, recall, method="higher")) if needed else 1


def _visits(index):
    """One row for each region that a query visits, with the cells to look at."""

    def visits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = index.value
        ends = np.cumsum(found.members)
        first, last = (ends - found.members) // found.region_rows, (ends - 1) // found.region_rows
        for batch in batches:
            query, region, cell = [], [], []
            for i, (a, b) in enumerate(zip(*found.distances(matrix(batch), queries=True)) if batch.num_rows else ()):
                cells = np.array(found.visits(a, b, found.depth))
                spans = last[cells] - first[cells] + 1
                cells = np.repeat(cells, spans)
                region.append(first[cells] + np.arange(len(cells)) - np.repeat(np.cumsum(spans) - spans, spans))
                query.append(np.full(len(cells), i))
                cell.append(cells)
            if query:
                query, region, cell = map(np.concatenate, (query, region, cell))
                order = np.lexsort((cell, region, query))
                bounds = run_bounds(query[order] * (int(last.max()) + 1) + region[order])
                at = order[bounds[:-1]]
                rows = batch.take(pa.array(query[at]))
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(region[at]), lists(cell[order], bounds)], names=[*rows.schema.names, "region", "cells"])

    return visits


def _rerank(keep: int):
    """The best entries of each query in one region, by their inner products."""

    def rerank(visits: pa.Table, entries: pa.Table) -> pa.Table:
        query_ids, queries = column(visits, "vec_id"), matrix(visits)
        ids, cells, vectors = column(entries, "vec_id"), column(entries, "cell"), matrix(entries)
        by_cell = cells.argsort(kind="stable")
        ids, cells, vectors = ids[by_cell], cells[by_cell], vectors[by_cell]
        wanted, sizes = flat(visits, "cells")
        asks = np.repeat(np.arange(len(queries)), sizes)[wanted.argsort(kind="stable")]
        wanted = np.sort(wanted)
        best = np.full((len(queries), keep), -np.inf)
        found = []
        bounds = run_bounds(cells)
        for start, end in zip(bounds[:-1], bounds[1:]):
            here = asks[slice(*np.searchsorted(wanted, [cells[start], cells[start] + 1]))]
            for part in np.split(np.arange(start, end), range(4096, end - start, 4096)) if len(here) else ():
                scores = queries[here] @ vectors[part].T
                scores[query_ids[here, None] == ids[part]] = -np.inf
                best[here] = np.partition(np.hstack([best[here], scores]), -keep)[:, -keep:]
                bound = best[here].min(1)
                i, j = np.nonzero((scores >= (bound - ROUNDING * np.abs(bound))[:, None]) & (scores > -np.inf))
                found.append(np.stack([here[i], part[j]]))
        query, entry = np.concatenate(found, axis=1) if found else np.zeros((2, 0), int)
        # The same sum for equal vectors, wherever they lie.
        scores = np.concatenate([(queries[q] * vectors[e]).sum(1) for q, e in zip(*(np.array_split(x, 1 + len(query) // 65536) for x in (query, entry)))])
        at = _best(query, ids[entry], scores, keep)
        return pa.table({"query_id": query_ids[query[at]], "vec_id": ids[entry[at]], "score": scores[at]})

    return rerank


def _some(rows: DataFrame, of: int, wanted: int) -> pa.Table:
    """About ``wanted`` rows, picked by hash; at most twice as many."""
    share = min(1.0, wanted / max(of, 1))
    picked = rows.where(F.pmod(F.xxhash64("vec_id", "embedding"), F.lit(1 << 30)) < int(share * (1 << 30)) + 1)
    return picked.select("vec_id", "embedding").limit(2 * wanted).toArrow()


def nearest_neighbours(vectors: DataFrame, asks: Column, neighbours: int = NEIGHBOURS, recall: float = RECALL, seed: int = 7) -> DataFrame:
    """Rows (query_id, rank, vec_id, score): for each row of ``vectors`` (vec_id, embedding)
    that ``asks``, the other rows with the largest inner product, which is the score.

    Ranks start at 1; ties go to the smaller vec_id; with fewer other rows all are returned.
    Rows take no part, as queries or as neighbours, if vec_id is null, if the vector is null,
    empty or all zero or holds null or non-finite numbers, or if it isn't as long as most.
    Rows that share a vec_id with the query count as the query itself.

    The centroids are fitted on a sample of ``FITTED_ON`` vectors; every vector is indexed.
    A sample of queries is compared with all vectors first, and all queries then go as far
    as that sample needs to find ``recall`` of its true neighbours.  So vectors without
    any structure cost many comparisons, and clustered ones few."""
    spark = vectors.sparkSession
    shared_folder(spark)
    square = F.aggregate(F.col("embedding").cast("array<double>"), F.lit(0.0), lambda total, x: total + x * x)
    sound = vectors.select(F.col("vec_id").cast("long"), "embedding", asks.alias("asks"), square.alias("_square"), F.size("embedding").alias("_size"))
    sound = sound.where("vec_id is not null and _square > 0 and _square < double('infinity')")
    sizes = sound.groupBy("_size").agg(F.count("*").alias("rows"), F.count(F.when(F.col("asks"), 1)).alias("asking"), F.max("_square").alias("longest"))
    most = sizes.orderBy(F.desc("rows"), F.desc("_size")).first()
    if most is None or not most.asking:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    sound = sound.where(F.col("_size") == most["_size"])
    queries = sound.where("asks").select("vec_id", "embedding")
    # Of equal vectors, only those with the smallest ids can be among the nearest.
    copies = Window.partitionBy("embedding").orderBy("vec_id")
    entries = sound.withColumn("_copy", F.row_number().over(copies)).where(F.col("_copy") <= neighbours + 1).select("vec_id", "embedding")

    rng = np.random.default_rng(seed)
    sample = matrix(_some(sound, most.rows, FITTED_ON))
    if not len(sample):
        sample = matrix(sound.select("embedding").limit(1).toArrow())
    index = MultiIndex(float(np.sqrt(most.longest)), np.zeros((1, max(1, most["_size"] // 2))), np.zeros((1, 1)))
    cut = index.first.shape[1]
    more = np.sqrt(np.maximum(index.longest**2 - (sample**2).sum(1), 0))
    centroids = int(np.clip(np.sqrt(most.rows / IN_A_CELL), 1, MOST_CENTROIDS))
    index.first, index.second = (_fit(x, centroids, rng) for x in np.split(np.column_stack([sample, more]), [cut], axis=1))

    placed = entries.mapInArrow(_with_cells(spark.sparkContext.broadcast(index)), _wider(entries, "cell long")).checkpoint()
    index.members = np.zeros(len(index.first) * len(index.second), np.int64)
    for cell, members in placed.groupBy("cell").count().collect():
        index.members[cell] = members
    asked = _some(queries, most.asking, MEASURED_ON)
    index.depth = _needed_depth(index, placed, (column(asked, "vec_id"), matrix(asked)), neighbours, recall) if len(asked) else int(index.members.sum())
    index.region_rows = max(1, REGION_VALUES // most["_size"])

    # Cells lie one after the other, cut into regions of equal size: a large cell has several.
    known = spark.sparkContext.broadcast(index)
    visits = queries.mapInArrow(_visits(known), _wider(queries, "region long, cells array<long>")).checkpoint()
    parts = visits.groupBy("region").agg(F.ceil(F.count("*") / REGION_QUERIES).alias("_parts"))
    visits = visits.join(parts, "region").select("*", F.pmod(F.xxhash64("vec_id"), "_parts").alias("part")).drop("_parts")
    regions = placed.mapInArrow(_with_region(known), _wider(placed, "region long")).join(parts.toDF("region", "_pieces"), "region")
    regions = regions.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_pieces") - 1)))
    found = visits.groupBy("region", "part").cogroup(regions.groupBy("region", "part")).applyInArrow(_rerank(neighbours), FOUND)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= neighbours).select("query_id", "rank", "vec_id", "score")


def _with_region(index):
    """Spreads the vectors of each cell over the regions that it reaches into."""

    def regions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members = index.value.members
        starts = np.cumsum(members) - members
        for batch in batches:
            cells, ids = column(batch, "cell"), column(batch, "vec_id")
            place = starts[cells] + ids * 0x9E3779B1 % (1 << 32) % members[cells]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(place // index.value.region_rows)], names=[*batch.schema.names, "region"])

    return regions
