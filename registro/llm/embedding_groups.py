"""Near-duplicate embeddings: random-hyperplane hashing proposes, exact cosine decides."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registro.llm.arrays import column, flat, lists
from registro.llm.graph import connected_components, smallest_linked
from registro.sources.storage import shared_folder

COSINE = 0.9
# Chance that a pair just at the threshold meets in some table; closer pairs meet more often.
RECALL = 0.98
# Vectors that share a bucket on average, and that are compared with each other in one go.
IN_A_BUCKET, BLOCK = 64, 2048

FOUND = "id long, links long, tied_to long"


def tables_and_bits(vectors: int, cosine: float = COSINE, recall: float = RECALL) -> tuple[int, int]:
    """More vectors get longer hashes, so that buckets stay small, and more tables to make up for it."""
    bits = min(48, max(6, round(math.log2(max(vectors, 1) / IN_A_BUCKET + 1))))
    meets = (1 - math.acos(cosine) / math.pi) ** bits
    return math.ceil(math.log(1 - recall) / math.log(1 - meets)), bits


def _codes(tables: int, bits: int, seed: int):
    """Each vector's side of ``bits`` random hyperplanes, for every table."""

    def codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes: dict[int, np.ndarray] = {}
        for batch in batches:
            values, sizes = flat(batch, "vector")
            out = np.zeros((len(sizes), tables), np.int64)
            ends = np.cumsum(sizes)
            for size in np.unique(sizes):
                if size not in planes:
                    planes[size] = np.random.default_rng((seed, int(size))).standard_normal((size, tables * bits))
                rows = np.flatnonzero(sizes == size)
                sides = values[(ends[rows] - size)[:, None] + np.arange(size)] @ planes[size] > 0
                out[rows] = sides.reshape(len(rows), tables, bits) @ (1 << np.arange(bits, dtype=np.int64))
            bounds = np.arange(len(sizes) + 1) * tables
            yield pa.RecordBatch.from_arrays([*batch.columns, lists(out.ravel(), bounds)], names=[*batch.schema.names, "codes"])

    return codes


def _compare(cosine: float):
    """Count the links in one bucket, or between two parts of a large one."""

    def compare(key: tuple, table: pa.Table) -> pa.Table:
        at, _, _, left, right = (x.as_py() for x in key)
        ids, weights, part = (column(table, x) for x in ("id", "copies", "part"))
        n = len(ids)
        vectors = flat(table, "vector")[0].reshape(n, -1)
        codes = flat(table, "codes")[0].reshape(n, -1)
        ones = np.flatnonzero(part == left)
        others = np.flatnonzero(part == right)
        links, ends = np.zeros(n, np.int64), []
        for rows in np.array_split(ones, 1 + len(ones) // 512):
            a, b = np.nonzero(vectors[rows] @ vectors[others].T >= cosine)
            a, b = rows[a], others[b]
            once = a < b if left == right else np.ones(len(a), bool)
            # A pair that met in an earlier table was counted there.
            once[once] = ~(codes[a[once], :at] == codes[b[once], :at]).any(axis=1)
            a, b = a[once], b[once]
            np.add.at(links, a, weights[b])
            np.add.at(links, b, weights[a])
            ends.append(np.unique(np.stack([a, b], 1), axis=0))
        a, b = np.concatenate(ends).T
        first = smallest_linked(n, a, b)
        linked = links > 0
        return pa.table({"id": ids[linked], "links": links[linked], "tied_to": ids[first[linked]]})

    return compare


def similar_vectors(vectors: DataFrame, cosine: float = COSINE, recall: float = RECALL, seed: int = 7) -> DataFrame:
    """Rows (vec_id, n_links, component_id, kept) for every row of ``vectors`` (vec_id, embedding).

    n_links counts the other rows found at a cosine of at least ``cosine``, copies
    included; component_id is the smallest vec_id that links lead to; kept marks the row
    that stands for its component.  Vectors that are null, empty, all zero, or hold null or
    non-finite components have no links, nor do vectors of different lengths.  Every link
    is checked in double precision; a pair just at the threshold is found with probability
    ``recall``.  Equal vectors are compared once, however many there are.  Rows that repeat a
    vec_id are all kept; a vector that only rows without a vec_id have isn't compared."""
    shared_folder(vectors.sparkSession)
    given = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("embedding"))
    square = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x * x)
    usable = F.coalesce(F.expr("_norm > 0 and _norm < double('infinity')"), F.lit(False))
    measured = given.withColumn("_norm", F.sqrt(square))
    sound = measured.where(usable)
    sound = sound.withColumn("vector", F.expr("transform(embedding, x -> x / _norm)"))
    classes = sound.groupBy("embedding").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.first("vector").alias("vector")
    )
    classes = classes.where("id is not null").checkpoint()

    tables, bits = tables_and_bits(classes.count(), cosine, recall)
    shape = "id long, copies long, vector array<double>, codes array<long>"
    hashed = classes.select("id", "copies", "vector").mapInArrow(_codes(tables, bits, seed), shape)
    placed = hashed.select("*", F.size("vector").alias("size"), F.posexplode("codes").alias("at", "code"))
    crowded = placed.groupBy("size", "at", "code").count().where(F.col("count") > BLOCK)
    placed = placed.join(crowded, ["size", "at", "code"], "left").withColumn("_parts", F.coalesce(F.ceil(F.col("count") / BLOCK), F.lit(1)))
    placed = placed.withColumn("part", F.pmod(F.xxhash64("id"), "_parts"))
    placed = placed.withColumn("_other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_parts") - 1)))
    placed = placed.withColumns({"left": F.least("part", "_other"), "right": F.greatest("part", "_other")}).drop("count", "_parts", "_other")
    found = placed.groupBy("at", "size", "code", "left", "right").applyInArrow(_compare(cosine), FOUND).checkpoint()

    components = connected_components(found.select(F.col("id").alias("a"), F.col("tied_to").alias("b")))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    classes = classes.join(links, "id", "left").join(components, "id", "left")
    classes = classes.select("embedding", "copies", "links", F.coalesce("component", "id").alias("component"))
    named = sound.select("vec_id", "embedding").join(classes, "embedding", "left")
    named = named.select("vec_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component")
    rest = measured.where(~usable).select("vec_id", F.lit(0).cast("long"), "vec_id")
    every = named.union(rest)
    return every.select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id")
    ).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
