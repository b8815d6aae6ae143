"""What the removals of repeated passages share: which documents to look at,
who has a passage first, and cutting the found ranges out of the texts."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from registro.llm.arrays import U64, column, frugal, run_bounds, texts
from registro.llm.shared import Postings, bucket_count, shared_keys, text_bytes
from registro.operators.skew import salted_join

RANGES = "doc_id long, content long, start long, end long"

# The window minima of a text, piece by piece, each with the place of its first window.
Minima = Callable[[np.ndarray], Iterator[tuple[int, np.ndarray]]]


def has_earlier(hashes: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """For each window: does an equal one belong to a smaller document?"""
    order = np.argsort(hashes, kind="stable")
    bounds = run_bounds(hashes[order])
    out = np.zeros(len(hashes), bool)
    if len(order):
        held = docs[order]
        out[order] = held > np.repeat(np.minimum.reduceat(held, bounds[:-1]), np.diff(bounds))
    return out


def ranges_of(docs: np.ndarray, contents: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Table:
    """Ranges to remove from the texts of documents."""
    return pa.table({name: x.astype(np.int64) for name, x in zip(("doc_id", "content", "start", "end"), (docs, contents, starts, ends))})


def flagged_ranges(flags: np.ndarray, of: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of flagged windows, which lie in strings ``of``, as (string, start, end).
    ``first`` has the place of each window; ``end`` covers the last window."""
    at = np.flatnonzero(flags)
    if not len(at):
        return at, at, at
    cut = np.flatnonzero((np.diff(at) > 1) | (of[at[1:]] != of[at[:-1]])) + 1
    begin, last = at[np.concatenate(([0], cut))], at[np.concatenate((cut - 1, [len(at) - 1]))]
    return of[begin], first[begin], first[last] + width


def with_content(docs: DataFrame) -> DataFrame:
    """``content`` tells rows apart that repeat a doc_id with another text."""
    return docs.withColumn("_content", F.hash("text").cast("long"))


def _later_copies(docs: DataFrame) -> DataFrame:
    """Rows (doc_id, _content) whose whole text an earlier document has."""
    named = with_content(docs).select("doc_id", "_content", F.xxhash64("text").alias("_text"))
    first = named.groupBy("_text", "_content").agg(F.min("doc_id").alias("_first"), F.max("doc_id").alias("_last")).where("_first < _last")
    return salted_join(named, first, ["_text", "_content"], ["doc_id"]).where("doc_id > _first").select("doc_id", "_content")


def candidates(docs: DataFrame, minima: Minima, per_byte: float) -> DataFrame:
    """Documents with their ``_content`` and, in ``_keys``, the window minima that they share
    with another one.  Equal windows have equal minima, so nothing else can
    repeat.  ``per_byte`` is about how many minima a byte of text has.

    ``_copied`` has the _content of texts that repeat as a whole.  What they share with
    later documents is also in the first of their copies, so nobody needs to look at them.

    All documents stay, with all columns, so that they are shuffled as they are for
    ``cut_out``, and Spark does it once for both."""

    def postings(batch: pa.RecordBatch) -> Iterator[Postings]:
        for doc, raw in zip(column(batch, "doc_id"), texts(batch)):
            found = [x[run_bounds(x)[:-1]] for _, x in minima(raw) if len(x)]
            if found:
                keys = np.unique(np.concatenate(found)).view(np.int64)
                yield keys, np.full(len(keys), doc), np.zeros(len(keys), np.int64)

    given = docs.where("doc_id is not null").select("doc_id", "text")
    shared = shared_keys(given, postings, bucket_count(text_bytes(given) * per_byte)).select("owner", "key", F.lit(None).cast("long").alias("_copy"))
    marks = shared.union(_later_copies(given).select("doc_id", F.lit(None).cast("long"), "_content"))
    marks = marks.groupBy(F.col("owner").alias("_owner")).agg(F.collect_list("key").alias("_keys"), F.collect_set("_copy").alias("_copied"))
    joined = with_content(docs).join(marks, F.col("doc_id") == F.col("_owner"), "left").drop("_owner")
    none = F.array().cast("array<bigint>")
    return joined.withColumns({"doc_id": F.coalesce("doc_id", F.lit(0)), "_keys": F.coalesce("_keys", none), "_copied": F.coalesce("_copied", none)})


def shared_runs(raw: np.ndarray, keys: np.ndarray, minima: Minima) -> Iterator[tuple[int, int, int]]:
    """Consecutive windows with the same shared minimum, as (minimum, first window, windows)."""
    if not len(keys):
        return
    keys = np.sort(keys.view(U64))
    for offset, found in minima(raw):
        if len(found):
            bounds = run_bounds(found)
            values = found[bounds[:-1]]
            place = np.minimum(np.searchsorted(keys, values), len(keys) - 1)
            for i in np.flatnonzero(keys[place] == values):
                yield int(values[i]), offset + int(bounds[i]), int(bounds[i + 1] - bounds[i])


def cut_out(docs: DataFrame, ranges: DataFrame, cut: Callable[[np.ndarray, np.ndarray, np.ndarray], tuple], added: StructType) -> DataFrame:
    """All rows of ``docs`` with the columns that ``cut`` makes of (text, starts, ends).
    The ranges are sorted and don't touch each other."""

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            contents, found = column(batch, "_content"), batch.column(batch.schema.get_field_index("_found"))
            sizes = found.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
            of, begin, end = (x.to_numpy(zero_copy_only=False) for x in found.flatten().flatten())
            last = np.cumsum(sizes)
            rows = []
            for i, raw in enumerate(texts(batch)):
                mine = slice(last[i] - sizes[i], last[i])
                same = of[mine] == contents[i]
                starts, ends = begin[mine][same], end[mine][same]
                order = np.argsort(starts, kind="stable")
                starts, ends = starts[order], np.maximum.accumulate(ends[order])
                new = np.concatenate(([True], starts[1:] > ends[:-1]))[: len(starts)]
                rows.append(cut(raw, starts[new], ends[np.concatenate((new[1:], [True]))[: len(ends)]]))
            made = [pa.array(x, t) for x, t in zip(zip(*rows), types)] if rows else [pa.array([], t) for t in types]
            kept = [(name, x) for name, x in zip(batch.schema.names, batch.columns) if name not in ("_content", "_found")]
            yield pa.RecordBatch.from_arrays([x for _, x in kept] + made, names=[name for name, _ in kept] + added.names)

    from pyspark.sql.pandas.types import to_arrow_type

    types = [to_arrow_type(x.dataType) for x in added]
    found = ranges.groupBy(F.col("doc_id").alias("_doc")).agg(F.collect_list(F.struct("content", "start", "end")).alias("_found"))
    marked = with_content(docs).join(found, F.col("doc_id") == F.col("_doc"), "left").drop("_doc")
    return marked.mapInArrow(frugal(finish), StructType(docs.schema.fields + added.fields))
