"""Removes byte strings that an earlier document has too, by merging sorted suffixes.

Tasks sort the suffixes of their texts and send them as front-coded runs: each suffix
says how many bytes it has in common with the one before, and carries only the rest.
A bucket merges its runs with a loser tree that uses these common prefixes, so bytes
known to be equal are never compared again.  Only suffixes that may repeat travel:
one for each group of neighbouring windows that share a minimum with another document,
cut where the last of these windows ends.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructType

from registro.llm.arrays import PIECE, column, flat, frugal, frugal_groups, run_bounds, sliding_min, texts, window_hashes
from registro.llm.repeats import RANGES, candidates, cut_out, flagged_ranges, has_earlier, ranges_of, shared_runs
from registro.llm.shared import bucket_count, text_bytes

WIDTH = 50
# Bytes of the groups among which a window's minimum is found.
GROUP = 16
# What a task merges at a time; it holds many times as much in memory.
BYTES_IN_A_BUCKET = 2 << 20
# Suffixes that a task sorts at a time, and bytes of them that it hashes at a time.
RUN, SLICE = 50_000, 1 << 20

RUNS = "bucket long, docs array<long>, contents array<int>, starts array<int>, lengths array<int>, common array<int>, rest binary"
ADDED = (
    StructType().add("n_bytes", LongType()).add("n_removed", LongType())
    .add("removed_spans", ArrayType(StructType().add("start", LongType()).add("end", LongType())))
    .add("kept_bytes", BinaryType())
)

# doc_id, content, start
Place = tuple[int, int, int]


def _minima(width: int, group: int):
    def minima(raw: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        for offset in range(0, len(raw) - width + 1, PIECE):
            yield offset, sliding_min(window_hashes(raw[offset : offset + PIECE + width - 1], group), width - group + 1)

    return minima


def common_prefix(a: bytes, b: bytes) -> int:
    n = min(len(a), len(b))
    return n - ((int.from_bytes(a[:n]) ^ int.from_bytes(b[:n])).bit_length() + 7) // 8


def merge_runs(runs: list[Iterator[tuple[int, bytes, Place]]]) -> Iterator[tuple[int, bytes, Place]]:
    """Merge sorted runs of (bytes in common with the one before, suffix, place).

    Each waiting suffix knows how much it has in common with the last one that came
    out.  Of two, the one with more in common is smaller; only if both have the same do
    their bytes decide, from there on."""
    size = 1 << max(0, len(runs) - 1).bit_length()
    done = (-1, b"", (0, 0, 0))
    heads = [next(x, done) for x in runs] + [done] * (size - len(runs))
    common = [min(x[0], 0) for x in heads]

    def play(a: int, b: int) -> tuple[int, int]:
        """The winner and the loser, which then knows what it has in common with the winner."""
        if common[a] != common[b]:
            return (a, b) if common[a] > common[b] else (b, a)
        known = common[a]
        if known < 0:
            return a, b
        x, y = heads[a][1][known:], heads[b][1][known:]
        if y < x:
            a, b = b, a
        common[b] = known + common_prefix(x, y)
        return a, b

    losers = [0] * size
    winners = [0] * size + list(range(size))
    for node in range(size - 1, 0, -1):
        winners[node], losers[node] = play(winners[2 * node], winners[2 * node + 1])
    best = winners[1]
    while common[best] >= 0:
        yield common[best], heads[best][1], heads[best][2]
        heads[best] = next(runs[best], done)
        common[best] = heads[best][0]
        node = (best + size) >> 1
        while node:
            best, losers[node] = play(best, losers[node])
            node >>= 1


def _coded(suffixes: list[tuple[bytes, Place]]) -> tuple[list[int], bytes]:
    """Front coding of sorted suffixes."""
    common, rest, before = [], [], b""
    for suffix, _ in suffixes:
        common.append(common_prefix(before, suffix))
        rest.append(suffix[common[-1] :])
        before = suffix
    return common, b"".join(rest)


def _decoded(row: dict) -> Iterator[tuple[int, bytes, Place]]:
    at, suffix, rest = 0, b"", row["rest"]
    for common, length, *place in zip(row["common"], row["lengths"], row["docs"], row["contents"], row["starts"]):
        suffix = suffix[:common] + rest[at : at + length - common]
        at += length - common
        yield common, suffix, tuple(place)


def _sorted_runs(width: int, group: int, buckets: int):
    """A task's suffixes, sorted and front-coded, a row for each bucket.  If a smaller
    document of the task has an equal suffix, all its windows repeat: it goes to any
    bucket, without its bytes.  So does a text that repeats as a whole."""
    minima = _minima(width, group)

    def rows(held: list[tuple[int, bytes, Place]], whole: list[tuple[int, Place]]) -> pa.RecordBatch:
        held.sort()
        out: dict[str, list] = {x: [] for x in ("bucket", "docs", "contents", "starts", "lengths", "common", "rest")}
        open_: dict[int, list] = {}
        known: dict[int, list] = {}
        for length, place in whole:
            known.setdefault(place[0] % buckets, []).append((length, place))
        before = None
        for bucket, suffix, place in held:
            if before and before[0] == suffix and before[1] < place[0]:
                known.setdefault(place[0] % buckets, []).append((len(suffix), place))
            else:
                open_.setdefault(bucket, []).append((suffix, place))
                before = suffix, place[0]
        for found, coded in ((open_, True), (known, False)):
            for bucket, suffixes in found.items():
                common, rest = _coded(suffixes) if coded else ([], None)
                places = zip(*(place for _, place in suffixes))
                lengths = [len(x) if coded else x for x, _ in suffixes]
                for name, values in zip(out, (bucket, *map(list, places), lengths, common, rest)):
                    out[name].append(values)
        kinds = [pa.int64(), pa.list_(pa.int64()), *[pa.list_(pa.int32())] * 4, pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(out.values(), kinds)], names=list(out))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[int, bytes, Place]] = []
        whole: list[tuple[int, Place]] = []
        for batch in batches:
            keys, sizes = flat(batch, "_keys")
            ends = np.cumsum(sizes)
            copied = batch.column(batch.schema.get_field_index("_copied")).to_pylist()
            for i, (doc, content, raw) in enumerate(zip(column(batch, "doc_id").tolist(), column(batch, "_content").tolist(), texts(batch))):
                if content in copied[i]:
                    whole += [(len(raw), (doc, content, 0))] if len(raw) >= width else []
                    continue
                for key, first, windows in shared_runs(raw, keys[ends[i] - sizes[i] : ends[i]], minima):
                    held.append((key % buckets, raw[first : first + windows + width - 1].tobytes(), (doc, content, first)))
                if len(held) >= RUN:
                    yield rows(held, whole)
                    held, whole = [], []
        if held or whole:
            yield rows(held, whole)

    return pack


def _all_windows(suffixes: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, suffix and place of every window, worked out for a few suffixes at a time."""
    lengths = np.array([len(x) for x in suffixes])
    slices = np.flatnonzero(np.diff(np.cumsum(lengths) // SLICE, prepend=-1))
    found = []
    for begin, end in zip(slices, np.append(slices[1:], len(suffixes))):
        sizes = lengths[begin:end]
        string = np.repeat(np.arange(end - begin), sizes)
        at = np.arange(len(string)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        whole = np.flatnonzero(at <= sizes[string] - width)
        hashes = window_hashes(np.frombuffer(b"".join(suffixes[begin:end]), np.uint8), width)[whole]
        found.append((hashes, (string[whole] + begin).astype(np.int32), at[whole].astype(np.int32)))
    return tuple(map(np.concatenate, zip(*found)))


def _repeated(width: int):
    def repeated(table: pa.Table) -> pa.Table:
        runs, ranges = [], []
        for row in table.to_pylist():
            if row["rest"] is None:
                starts = np.array(row["starts"])
                ranges.append((np.array(row["docs"]), np.array(row["contents"]), starts, starts + row["lengths"]))
            else:
                runs.append(_decoded(row))
        suffixes: list[bytes] = []
        of, places = [], []
        for common, suffix, place in merge_runs(runs):
            if not suffixes or common < len(suffix) or len(suffix) != len(suffixes[-1]):
                suffixes.append(suffix)
            of.append(len(suffixes) - 1)
            places.append(place)
        if places:
            docs, contents, starts = np.array(places, np.int64).T
            of = np.array(of)
            lengths = np.array([len(x) for x in suffixes])
            first_doc = np.minimum.reduceat(docs, run_bounds(of)[:-1])
            # Equal suffixes: all but the smallest document's repeat as a whole.
            later = docs > first_doc[of]
            ranges.append((docs[later], contents[later], starts[later], (starts + lengths[of])[later]))
            # The others may repeat in part: look at each window.
            hashes, string, at = _all_windows(suffixes, width)
            found, start, end = flagged_ranges(has_earlier(hashes, first_doc[string]), string, at, width)
            # A suffix's smallest document may hold it more than once.
            own = np.flatnonzero(~later)
            low, high = np.searchsorted(found, of[own]), np.searchsorted(found, of[own], side="right")
            holder = np.repeat(own, high - low)
            pick = np.arange(len(holder)) - np.repeat(np.cumsum(high - low) - (high - low), high - low) + np.repeat(low, high - low)
            ranges.append((docs[holder], contents[holder], starts[holder] + start[pick], starts[holder] + end[pick]))
        return ranges_of(*map(np.concatenate, zip(*ranges)))

    return repeated


def _keep_bytes(whole_characters: bool):
    def keep_bytes(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple:
        keep = np.ones(len(raw), bool)
        for start, end in zip(starts, ends):
            keep[start:end] = False
        removed = int(len(raw) - keep.sum())
        if removed and whole_characters:
            first = np.flatnonzero((raw & 0xC0) != 0x80)
            keep = np.repeat(np.minimum.reduceat(keep, first), np.diff(np.append(first, len(raw))))
        spans = [{"start": int(a), "end": int(b)} for a, b in zip(starts, ends)]
        return len(raw), removed, spans, raw[keep].tobytes()

    return keep_bytes


def remove_repeated_strings(docs: DataFrame, width: int = WIDTH, whole_characters: bool = False) -> DataFrame:
    """Adds n_bytes, n_removed, removed_spans and kept_bytes to all rows of ``docs`` (doc_id, text, ...).

    A byte of the UTF-8 text is removed when it lies in a string of ``width`` bytes that
    also starts in a document with a smaller doc_id, in the texts as given.  Spans that
    touch are one.  A null text is empty; a row without a doc_id is kept whole and
    removes nothing; columns of ``docs`` with the added names are replaced.  Removal may
    cut a character of several bytes; with ``whole_characters``, kept_bytes leaves out
    what is left of it, and is valid UTF-8.

    Windows are compared within their bucket, by a 64-bit hash."""
    docs = docs.drop(*ADDED.names).withColumn("doc_id", F.col("doc_id").cast("long"))
    buckets = bucket_count(text_bytes(docs), BYTES_IN_A_BUCKET)
    found = candidates(docs, _minima(width, GROUP), 2 / (width - GROUP + 2))
    runs = found.mapInArrow(frugal(_sorted_runs(width, GROUP, buckets)), RUNS)
    ranges = runs.groupBy("bucket").applyInArrow(frugal_groups(_repeated(width)), RANGES)
    return cut_out(docs, ranges, _keep_bytes(whole_characters), ADDED)
