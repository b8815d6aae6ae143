"""Which keys do several owners have in common?

Similarity joins and repeated-passage searches start with the same question:
of all the hashes that documents hold, which occur in at least two of them?
Sending one row for each hash through a shuffle is wasteful, so tasks pack
hashes by bucket, and a bucket's owners are compared with one numpy sort.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registro.llm.arrays import U64, column, flat, frugal, frugal_groups, lists, mix, run_bounds

# Postings that a task gathers before it packs them, which takes up to 300 bytes for each,
# and that a bucket holds on average.
PACK = 250_000
BUCKET_POSTINGS = 1_000_000

PACKED = "bucket int, known boolean, keys array<long>, owners array<long>, notes array<long>"
SHARED = "owner long, key long, note long"

Postings = tuple[np.ndarray, np.ndarray, np.ndarray]


def text_bytes(docs: DataFrame) -> int:
    return docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def bucket_count(postings: float, in_a_bucket: int = BUCKET_POSTINGS) -> int:
    """Buckets follow the input, so that each stays the same size."""
    return 1 + int(postings // in_a_bucket)


def _order_by_key(keys: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order by key; the start of each key's run; whether each run has two owners."""
    order = np.argsort(keys, kind="stable")
    bounds = run_bounds(keys[order])
    if not len(order):
        return order, bounds, np.zeros(0, bool)
    held = owners[order]
    return order, bounds, np.minimum.reduceat(held, bounds[:-1]) != np.maximum.reduceat(held, bounds[:-1])


def _pack(postings: Postings, buckets: int) -> pa.RecordBatch:
    """One row for each bucket.  A key that this task has already seen with two
    owners is known to be shared: two postings go to its bucket, to tell other
    tasks; the rest are spread by owner.  So a key held by a third of all
    owners costs its bucket two postings for each task."""
    keys, owners, notes = postings
    order, bounds, shared = _order_by_key(keys, owners)
    keys, owners, notes = keys[order], owners[order], notes[order]
    known = np.repeat(shared, np.diff(bounds))
    if len(order):
        for pick in (np.minimum, np.maximum):
            held = np.repeat(pick.reduceat(owners, bounds[:-1]), np.diff(bounds))
            known &= held != owners
    bucket = np.where(known, mix(owners.view(U64)), keys.view(U64) >> U64(20)) % U64(buckets)
    # In a bucket by owner again: equal neighbours compress well.
    order = np.lexsort((owners, known, bucket))
    group = bucket[order].astype(np.int64) * 2 + known[order]
    bounds = run_bounds(group)
    first = group[bounds[:-1]]
    return pa.RecordBatch.from_arrays(
        [pa.array((first >> 1).astype(np.int32)), pa.array((first & 1).astype(bool)), *(lists(x[order], bounds) for x in (keys, owners, notes))],
        names=["bucket", "known", "keys", "owners", "notes"],
    )


def _shared_in_bucket(table: pa.Table) -> pa.Table:
    known = np.repeat(column(table, "known"), flat(table, "keys")[1])
    keys, owners, notes = (flat(table, name)[0] for name in ("keys", "owners", "notes"))
    order, bounds, shared = _order_by_key(keys[~known], owners[~known])
    keep = known.copy()
    keep[np.flatnonzero(~known)[order[np.repeat(shared, np.diff(bounds))]]] = True
    return pa.table({"owner": owners[keep], "key": keys[keep], "note": notes[keep]})


def shared_keys(docs: DataFrame, postings: Callable[[pa.RecordBatch], Iterator[Postings]], buckets: int) -> DataFrame:
    """Rows (owner, key, note) for the keys that at least two owners hold.

    ``postings`` turns a batch of rows into arrays of keys, owners and notes,
    all 64-bit integers."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[Postings] = []
        size = 0
        for batch in batches:
            for found in postings(batch):
                held.append(found)
                size += len(found[0])
                if size >= PACK:
                    yield _pack(tuple(map(np.concatenate, zip(*held))), buckets)
                    held, size = [], 0
        if size:
            yield _pack(tuple(map(np.concatenate, zip(*held))), buckets)

    return docs.mapInArrow(frugal(pack), PACKED).groupBy("bucket").applyInArrow(frugal_groups(_shared_in_bucket), SHARED)
