"""Packs tokenized documents into as few sequences of a fixed length as it can.

How documents fill sequences depends only on how many there are of each length, and
there are no more lengths than tokens in a sequence.  So Spark counts lengths, a plan
is made for the counts, and Spark deals the documents out by that plan.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from registro.llm.token_ids import encoder, read_tokenizer
from registro.sources.storage import shared_folder

SEQUENCE = 2048
END_OF_TEXT = 0
# Documents among which places are numbered in one go.
NUMBERED = 50_000

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, kind string"

# So many sequences, each with these pieces: ((length, how many), ...).
Filled = tuple[int, tuple[tuple[int, int], ...]]


def _dominant(left: Counter, sizes: list[int], room: int) -> tuple[int, ...] | None:
    """What is best put beside the largest piece, if that can be proven: any other
    choice could be swapped for it without needing more sequences."""
    if not sizes or sizes[0] > room:
        return ()
    best = sizes[bisect_right(sizes, room) - 1]
    least = sizes[0] * 2 if left[sizes[0]] > 1 else sizes[0] + (sizes[1] if len(sizes) > 1 else room)
    if best == room or least > room:
        # It fills the sequence, or no two pieces fit.
        return (best,)
    left[best] -= 1
    second = max((x for x in sizes[: bisect_right(sizes, room - best)] if left[x]), default=0)
    half = next((x for x in reversed(sizes[: bisect_right(sizes, room // 2)]) if left[x]), 0)
    smallest = [x for x in sizes[:3] for _ in range(min(left[x] + (x == best), 3))][:3]
    left[best] += 1
    # At most two pieces fit, and neither of any other two is larger than its counterpart here.
    return (best, second) if second and second >= half and (len(smallest) < 3 or sum(smallest) > room) else None


def reduce_counts(counts: Counter, capacity: int) -> tuple[list[Filled], Counter]:
    """Fill sequences for good where dominance proves the choice, largest piece first.
    Returns them and the pieces that are left.  Sizes whose best company isn't proven
    are left for later, and then count as absent here."""
    left, later, done = Counter(counts), Counter(), []
    sizes = sorted(x for x in left if left[x])
    while sizes:
        largest = sizes[-1]
        left[largest] -= 1
        if not left[largest]:
            sizes.pop()
        company = _dominant(left, sizes, capacity - largest)
        left[largest] += 1
        if not left[largest] - 1:
            sizes.append(largest)
        if company is None or later and (len(company) != 1 or company[0] + largest < capacity) and largest < capacity:
            # With pieces set aside, only one piece that fills the sequence is proven.
            later[largest] += left.pop(largest)
            sizes.pop()
            continue
        used = Counter((largest, *company))
        # The proof looks at three pieces of a length at most, so it holds until so few are left.
        full = largest + sum(company) == capacity and len(company) < 2
        times = min(left[x] // n if full else max(1, (left[x] - 3) // n) for x, n in used.items())
        done.append((times, tuple(sorted(used.items()))))
        for x, n in used.items():
            left[x] -= times * n
            if not left[x]:
                del left[x]
                del sizes[bisect_left(sizes, x)]
    return done, later


def best_fit(counts: Counter, capacity: int) -> list[Filled]:
    """Best-fit decreasing for counted pieces: equal sequences are filled alike, in one step."""
    open_: dict[int, list[Filled]] = {}
    rooms: list[int] = []

    def put(room: int, filled: Filled) -> None:
        if room not in open_:
            insort(rooms, room)
        open_.setdefault(room, []).append(filled)

    for size in sorted(counts, reverse=True):
        left = counts[size]
        while left:
            at = bisect_left(rooms, size)
            if at == len(rooms):
                room, times, held = capacity, -(-left // (capacity // size)), ()
            else:
                room = rooms[at]
                times, held = open_[room].pop()
                if not open_[room]:
                    del open_[room], rooms[at]
            each = room // size
            full = min(times, left // each)
            left -= full * each
            if full:
                put(room - full // full * each * size, (full, (*held, (size, each))))
            if full < times:
                if left:
                    put(room - left * size, (1, (*held, (size, left))))
                    left, full = 0, full + 1
                if full < times and held:
                    put(room, (times - full, held))
    return [filled for group in open_.values() for filled in group]


def plan(counts: dict[int, int], capacity: int = SEQUENCE) -> list[Filled]:
    done, rest = reduce_counts(Counter(counts), capacity)
    return done + best_fit(rest, capacity)


def _places(plan_: list[Filled], sequence: int = 0) -> tuple[list[tuple[int, int, int, int, int, int]], int]:
    """For each length, which sequences (from ``sequence`` on) and offsets its pieces take, in the order they are numbered:
    (length, first number, number after the last, first sequence, pieces in each, offset); and the next free sequence."""
    rows, given = [], Counter()
    for times, held in plan_:
        offset = 0
        for length, each in held:
            rows.append((length, given[length], given[length] + times * each, sequence, each, offset))
            given[length] += times * each
            offset += length * each
        sequence += times
    return rows, sequence


def token_pieces(docs: DataFrame, capacity: int = SEQUENCE, tokenizer: str | None = None, by: str | None = None) -> DataFrame:
    """Rows (doc_id, piece, start, length, ids_crc32, kind): the token ids of each text and an
    end mark, cut into pieces of ``capacity`` where there are more.  The first piece takes what is over."""
    definition = read_tokenizer(docs.sparkSession, tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = encoder(definition.value)
        for batch in batches:
            rows = []
            for doc, text, kind in zip(*batch.columns):
                ids = memoryview(known.encode(text.as_py() or "") + END_OF_TEXT.to_bytes(4, "little"))
                total = len(ids) // 4
                cuts = [0, *range(total % capacity or capacity, total + 1, capacity)]
                for i, (start, end) in enumerate(zip(cuts, cuts[1:])):
                    rows.append((doc.as_py(), i, start, end - start, zlib.crc32(ids[4 * start : 4 * end]), kind.as_py()))
            if rows:
                types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.string())
                yield pa.RecordBatch.from_arrays([pa.array(x, of) for x, of in zip(zip(*rows), types)], names=PIECES.replace(",", "").split()[::2])

    kind = F.coalesce(F.col(by).cast("string"), F.lit("")) if by else F.lit("")
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), kind.alias("kind")).mapInArrow(run, PIECES)


def pack_documents(docs: DataFrame, capacity: int = SEQUENCE, tokenizer: str | None = None, by: str | None = None) -> DataFrame:
    """Rows (doc_id, piece, start, length, ids_crc32, sequence_id, offset) for every piece of ``docs`` (doc_id, text).

    A null text is empty and still has its end mark.  Rows that repeat a doc_id, or have
    none, are packed like all others.  Offsets in a sequence leave no gap.  With ``by``, a
    column of few values such as a language, no sequence holds documents of two of them."""
    shared_folder(docs.sparkSession)
    pieces = token_pieces(docs, capacity, tokenizer, by).checkpoint()
    # Equal lengths are numbered by block, so that a very common one isn't numbered in one task.
    blocks = 1 + pieces.count() // NUMBERED
    pieces = pieces.withColumn("_block", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(blocks)))
    pieces = pieces.withColumn("_block", F.when(F.col("doc_id").isNull(), F.lit(0)).otherwise(F.col("_block")))
    counted = pieces.groupBy("kind", "length", "_block").agg(F.count("*").alias("_n")).checkpoint()
    # At most ``capacity`` rows for each kind, whatever the corpus.
    lengths: dict[str, dict[int, int]] = {}
    for kind, length, n in counted.groupBy("kind", "length").agg(F.sum("_n")).collect():
        lengths.setdefault(kind, {})[length] = n
    places, sequence = [], 0
    for kind in sorted(lengths):
        found, sequence = _places(plan(lengths[kind], capacity), sequence)
        places += [(kind, *place) for place in found]
    shape = "kind string, length long, _from long, _to long, _first long, _each long, _offset long"
    places = docs.sparkSession.createDataFrame(places, shape)

    before = Window.partitionBy("kind", "length").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    counted = counted.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    within = Window.partitionBy("kind", "length", "_block").orderBy("doc_id", "piece", "start", "ids_crc32")
    numbered = pieces.withColumn("_number", F.row_number().over(within) - 1).join(counted, ["kind", "length", "_block"])
    numbered = numbered.withColumn("_number", F.col("_number") + F.col("_before"))
    placed = numbered.join(F.broadcast(places), ["kind", "length"]).where("_number >= _from and _number < _to")
    inside = F.col("_number") - F.col("_from")
    return placed.select(
        "doc_id", "piece", "start", "length", "ids_crc32",
        (F.col("_first") + F.floor(inside / F.col("_each"))).alias("sequence_id"),
        (F.col("_offset") + inside % F.col("_each") * F.col("length")).alias("offset"),
    )
