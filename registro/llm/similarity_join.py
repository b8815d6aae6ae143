"""Documents whose word shingles mostly agree, linked into groups.

Two texts of similarity ``s`` must share one of their first few shingles when
both list them in the same order, whatever that order is.  The join uses several
orders, each with rarely seen shingles first and ties broken by another hash.
The first order proposes pairs.  Most of them are ruled out by a short signature of
each set, so that only texts with a likely near copy are read again for their whole
sets.  The other orders have to confirm these pairs before their sets are compared.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from registro.llm.arrays import U64, frugal, lists, mix, ngram_hashes, texts, word_hashes
from registro.llm.graph import connected_components
from registro.llm.shared import Postings, bucket_count, shared_keys, text_bytes
from registro.operators.skew import broadcast_if_small, marked
from registro.sources.storage import shared_folder, work_folder

WORDS = 5
PERCENT = 80
# How common shingles are is kept in at most this many cells, of a byte each, whatever
# the corpus size.  Fewer shingles to a cell tell common ones better; results don't depend on it.
MOST_CELLS, BLOCK = 1 << 24, 1 << 16
BYTES_PER_WORD = 6
# Shingles of the first order's prefixes for each bucket of saved sets.
SETS_IN_A_BUCKET = 1_000_000
POSTINGS_IN_A_TASK = 200_000
# Shingles that a task hands back to Spark at a time: 4 MB.
SHINGLES_AT_ONCE = 500_000
# So many ids are sent to all tasks: 8 MB.  More are joined by a shuffle.
IDS_TO_ALL = 1_000_000

# 64-bit parts of a set's signature.  It tells sets of up to about 2,000 shingles apart.
SIGNATURE_PARTS = 16

SCAN = "doc_id long, n_shingles long, shingle_set long, signature array<long>, block int, counts binary"
SETS = "shingle_set long, shingles array<long>, second array<int>, third array<int>"


def shingle_hashes(raw: np.ndarray, words: int = WORDS) -> np.ndarray:
    """The distinct shingles of a text as sorted hashes; a text of fewer words is one shingle."""
    found = word_hashes(raw, ignore_case=True)
    if not len(found):
        return found
    return np.unique(ngram_hashes(found, min(words, len(found))) + U64(min(words, len(found))))


def _set_hash(shingles: np.ndarray) -> np.ndarray:
    return mix(np.add.reduce(mix(shingles + U64(7)), dtype=U64, keepdims=True) + U64(len(shingles))).view(np.int64)


def _signature(shingles: np.ndarray) -> np.ndarray:
    """Whether the number of shingles in each of some cells is odd, as bits.  A shingle that
    only one of two sets has changes one bit, so they differ in at least as many shingles as bits."""
    held = np.bincount((mix(shingles + U64(11)) % U64(64 * SIGNATURE_PARTS)).astype(np.int64), minlength=64 * SIGNATURE_PARTS)
    return np.packbits((held & 1).astype(bool)).view(np.int64)


def _scan(words: int, cells: int):
    """Each document's set as one hash and its signature, and how many sets have a shingle
    in each cell (255 stands for more)."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, seen = np.zeros(cells, np.uint8), set()
        for batch in batches:
            ids, sizes, sets, signatures = batch.column(0), [], [], [np.zeros(0, np.int64)]
            for raw in texts(batch):
                shingles = shingle_hashes(raw, words)
                found = int(_set_hash(shingles)[0])
                sizes.append(len(shingles))
                sets.append(found)
                signatures.append(_signature(shingles))
                if found not in seen:
                    seen.add(found)
                    at = (shingles % U64(cells)).astype(np.int32)
                    counts[at] += counts[at] < 255
            n = len(sizes)
            signed = lists(np.concatenate(signatures), np.arange(n + 1) * SIGNATURE_PARTS)
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(sizes, pa.int64()), pa.array(sets, pa.int64()), signed, pa.nulls(n, pa.int32()), pa.nulls(n, pa.binary())],
                names=["doc_id", "n_shingles", "shingle_set", "signature", "block", "counts"],
            )
        if seen:
            blocks = [zlib.compress(x.tobytes(), 1) for x in counts.reshape(-1, BLOCK)]
            n, none = len(blocks), pa.nulls(len(blocks), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [none, none, none, pa.nulls(n, pa.list_(pa.int64())), pa.array(range(n), pa.int32()), pa.array(blocks, pa.binary())],
                names=["doc_id", "n_shingles", "shingle_set", "signature", "block", "counts"],
            )

    return scan


def _total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(BLOCK, np.int64)
    block = None
    for batch in batches:
        block = batch.column(0)[:1]
        for counts in batch.column(1):
            total += np.frombuffer(zlib.decompress(counts.as_py()), np.uint8)
    # Half powers of two tell common from rare.
    level = np.floor(2 * np.log2(total + 1)).astype(np.uint8)
    yield pa.RecordBatch.from_arrays([block, pa.array([level.tobytes()], pa.binary())], names=["block", "levels"])


def _popularity(scanned: DataFrame, cells: int) -> np.ndarray:
    """How common the shingles of each cell are: 16 MB at most, whatever the corpus size."""
    counted = scanned.where("block is not null").select("block", "counts")
    rows = counted.groupBy("block").applyInArrow(_total, "block int, levels binary").collect()
    levels = np.zeros(cells, np.uint8)
    for block, found in rows:
        levels[block * BLOCK : (block + 1) * BLOCK] = np.frombuffer(found, np.uint8)
    return levels


def _prefix(shingles: np.ndarray, levels: np.ndarray, order: int, percent: int) -> np.ndarray:
    """The first shingles in the given order: so many that a set without any of
    them can't reach the similarity."""
    rank = (levels[shingles % U64(len(levels))].astype(U64) << U64(56)) | (mix(shingles + U64(order)) >> U64(8))
    least_shared = -(-percent * len(shingles) // 100)
    return np.sort(rank)[: len(shingles) - least_shared + 1]


def _prefix_postings(levels, words: int, percent: int):
    def postings(batch: pa.RecordBatch) -> Iterator[Postings]:
        for raw in texts(batch):
            shingles = shingle_hashes(raw, words)
            if n := len(shingles):
                keys = _prefix(shingles, levels.value, 0, percent).view(np.int64)
                yield keys, np.repeat(_set_hash(shingles), len(keys)), (n << 32) + np.arange(len(keys))

    return postings


def _whole_sets(levels, words: int, percent: int):
    def packed(found: list[np.ndarray]) -> pa.RecordBatch:
        columns = [[x.view(np.int64) for x in found]]
        columns += [[_prefix(x, levels.value, order, percent).astype(np.uint32).view(np.int32) for x in found] for order in (1, 2)]
        arrays = [lists(np.concatenate(x), np.cumsum([0, *map(len, x)])) for x in columns]
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate([_set_hash(x) for x in found])), *arrays], names=["shingle_set", "shingles", "second", "third"])

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, size = [], 0
        for batch in batches:
            for raw in texts(batch):
                if len(shingles := shingle_hashes(raw, words)):
                    found.append(shingles)
                    size += len(shingles)
                if size >= SHINGLES_AT_ONCE:
                    yield packed(found)
                    found, size = [], 0
        if found:
            yield packed(found)

    return sets


def _save_by_set(wanted: DataFrame, to_sets, buckets: int, name: str) -> DataFrame:
    """Save the sets of ``wanted`` (text, shingle_set) bucketed by their hash, as table
    ``name``: joins on it then move pairs, not sets.  Texts are several times smaller than
    their sets, so they are what is shuffled.  A task writes one bucket, as one file."""
    spark = wanted.sparkSession
    buckets = min(buckets, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets")))
    sets = wanted.repartition(buckets, "shingle_set").select("text").mapInArrow(frugal(to_sets), SETS)
    writer = sets.write.bucketBy(buckets, "shingle_set").option("path", work_folder(spark, name))
    writer.saveAsTable(name)
    return spark.table(name)


def with_ids(docs: DataFrame, ids: DataFrame, by: str = "doc_id") -> DataFrame:
    """Rows of ``docs`` whose ``by`` is in ``ids``, which holds each once, with its other columns."""
    near = marked(docs, ids, by).where("_marked").drop("_marked")
    return near.join(broadcast_if_small(ids, IDS_TO_ALL), by)


def without_ids(docs: DataFrame, ids: DataFrame, by: str = "doc_id") -> DataFrame:
    """Rows of ``docs`` whose ``by`` isn't in ``ids``.  Rows that aren't marked stay where
    they are read; if most stay, hardly any text is shuffled."""
    found = marked(docs, ids, by)
    near = found.where("_marked").drop("_marked").join(ids, by, "left_anti")
    return found.where("not _marked").drop("_marked").unionByName(near)


def _likely(pairs: DataFrame, signed: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) whose signatures allow that they are similar enough.  No similar pair is lost."""
    side = lambda x: signed.select(F.col("shingle_set").alias(x), F.col("n_shingles").alias(f"{x}_n"), F.col("signature").alias(f"{x}_signature"))
    both = pairs.join(side("b"), "b").join(side("a"), "a")
    apart = sum(F.bit_count(F.col("a_signature")[i].bitwiseXOR(F.col("b_signature")[i])) for i in range(SIGNATURE_PARTS))
    return both.where((100 + percent) * apart <= (100 - percent) * (F.col("a_n") + F.col("b_n"))).select("a", "b")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) that agree in the other orders, and then in their whole sets."""
    right = sets.select(*(F.col(x).alias(f"b_{x}") for x in sets.columns))
    both = pairs.join(right, F.col("b") == F.col("b_shingle_set")).join(sets, F.col("a") == F.col("shingle_set"))
    shared = F.size(F.array_intersect("shingles", "b_shingles"))
    union = F.size("shingles") + F.size("b_shingles") - shared
    return both.where(
        F.arrays_overlap("second", "b_second") & F.arrays_overlap("third", "b_third") & (100 * shared >= percent * union)
    ).select("a", "b")


def _undecided(waiting: DataFrame, percent: int) -> DataFrame:
    """Postings of keys that hold sets of several components, without the sets that are
    too large or too late in the order for any other one there: n - pos bounds what two
    sets share, if this key is the first that they share."""
    of_key = Window.partitionBy("key")
    left = (
        waiting.withColumns({"_n": F.min("n").over(of_key), "_low": F.min("component").over(of_key), "_high": F.max("component").over(of_key)})
        .where("_low <> _high")
        .where((100 + percent) * (F.col("n") - F.col("pos")) >= percent * (F.col("n") + F.col("_n")))
        .drop("_n", "_low", "_high")
        .checkpoint()
    )
    return left.coalesce(1 + left.count() // POSTINGS_IN_A_TASK)


def _join_sets(waiting: DataFrame, signed: DataFrame, sets_of: Callable[[DataFrame], DataFrame], percent: int) -> DataFrame | None:
    """Components (id, component) of the sets that are similar enough.

    ``signed`` has the signature of each, and ``sets_of`` gets some of them whole.
    ``waiting`` has key, shingle_set, n (set size), pos (place in the order) and component.
    Each round compares a few sets of every key, those with the fewest rare
    shingles, with all others there, and takes them out.  Sets that are linked by
    then need no comparison, so a group of near copies costs about one comparison
    for each member, not one for each pair.  It ends when no key holds two sets
    that are neither linked nor compared: every link counts."""
    links = components = None
    pivots = 1
    while not waiting.isEmpty():
        by_key = Window.partitionBy("key")
        place = F.row_number().over(by_key.orderBy("pos", "shingle_set"))
        chosen = waiting.withColumn("_place", place).where(F.col("_place") <= pivots).withColumn("_last", F.max(F.struct("pos", "shingle_set")).over(by_key))
        chosen = chosen.select("key", "_last", *(F.col(x).alias(f"a_{x}") for x in ("shingle_set", "n", "pos", "component"))).checkpoint()
        # The chosen sets are the first of their key, so the last of them tells which the others are.
        is_other = F.struct("pos", "shingle_set") > F.col("_last")
        may_share = F.least(F.col("n") - F.col("pos"), F.col("a_n") - F.col("a_pos"))
        pairs = (
            waiting.join(chosen, "key")
            .where((F.col("component") != F.col("a_component")) & (is_other | (F.col("shingle_set") > F.col("a_shingle_set"))))
            .where((100 + percent) * may_share >= percent * (F.col("n") + F.col("a_n")))
            .select(F.col("a_shingle_set").alias("a"), F.col("shingle_set").alias("b"))
            .distinct()
        )
        likely = _likely(pairs, signed, percent).checkpoint()
        if links is None or not likely.isEmpty():
            either = likely.select(F.explode(F.array("a", "b")).alias("shingle_set")).distinct()
            found = _confirmed(likely, sets_of(either), percent)
            links = (found if links is None else links.union(found)).checkpoint()
            components = connected_components(links).checkpoint()
        rest = waiting.drop("component").join(components.withColumnRenamed("id", "shingle_set"), "shingle_set", "left").repartition("key")
        rest = rest.join(chosen.groupBy("key").agg(F.first("_last").alias("_last")), "key").where(is_other).drop("_last")
        waiting = _undecided(rest.withColumn("component", F.coalesce("component", "shingle_set")), percent)
        pivots = min(pivots * 8, 512)
    return components


def similar_documents(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """Rows (doc_id, n_shingles, component_id) for every row of ``docs`` (doc_id, text).

    Texts are compared by their sets of ``words``-word shingles, A-Z in lower case;
    a shorter text is one shingle.  Two are linked when the shingles they share are at
    least ``percent`` percent of those that either has.  component_id is the smallest
    doc_id that links lead to.  A null or blank text has no shingles and no links.
    Groups are returned, not links or their number: texts that are in one group already
    aren't compared, so that a large group doesn't cost a comparison for each pair.
    Rows that repeat a doc_id are kept.  A null doc_id stays null and never names a group
    that has another one.

    Sets are told apart by 64-bit hashes.  Copies count as one set from the start."""
    spark = docs.sparkSession
    shared_folder(spark)
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    n_words = text_bytes(docs) / BYTES_PER_WORD
    cells = min(MOST_CELLS, max(BLOCK, 1 << int(n_words / 4).bit_length()))
    scanned = docs.mapInArrow(frugal(_scan(words, cells)), SCAN).checkpoint()
    rows = scanned.where("block is null").select("doc_id", "n_shingles", "shingle_set", "signature")
    levels = spark.sparkContext.broadcast(_popularity(scanned, cells))

    expected = n_words * (100 - percent) / 100
    live = shared_keys(docs, _prefix_postings(levels, words, percent), bucket_count(expected))
    # Dealt out by key before copies are dropped, since all that follows goes by key.
    postings = (
        live.select("key", F.col("owner").alias("shingle_set"), F.shiftright("note", 32).alias("n"), F.col("note").bitwiseAND(0xFFFFFFFF).alias("pos"))
        .repartition("key")
        .distinct()
    )
    waiting = _undecided(postings.withColumn("component", F.col("shingle_set")), percent)
    classes = rows.where("n_shingles > 0").groupBy("shingle_set").agg(F.min("doc_id").alias("doc_id"), *(F.first(x).alias(x) for x in ("n_shingles", "signature")))
    signed = classes.join(waiting.select("shingle_set").distinct(), "shingle_set", "left_semi").checkpoint()
    classes = classes.select("shingle_set", "doc_id")
    saved = []

    def sets_of(some: DataFrame) -> DataFrame:
        one_of_each = signed.join(some, "shingle_set", "left_semi").groupBy("doc_id").agg(F.min("shingle_set").alias("shingle_set"))
        saved.append(f"shingle_sets_{uuid.uuid4().hex}")
        wanted = with_ids(docs, one_of_each.checkpoint()).select("text", "shingle_set")
        return _save_by_set(wanted, _whole_sets(levels, words, percent), 1 + int(expected) // SETS_IN_A_BUCKET, saved[-1])

    try:
        components = _join_sets(waiting, signed, sets_of, percent)
    finally:
        for name in saved:
            spark.sql(f"DROP TABLE IF EXISTS {name}")
    if components is not None:
        classes = classes.join(components.withColumnRenamed("id", "shingle_set"), "shingle_set", "left")
        classes = classes.withColumn("component", F.coalesce("component", "shingle_set"))
        smallest = classes.groupBy("component").agg(F.min("doc_id").alias("component_id"))
        classes = classes.join(smallest, "component").select("shingle_set", "component_id")
    else:
        classes = classes.select("shingle_set", F.col("doc_id").alias("component_id"))
    named = rows.join(classes, "shingle_set", "left")
    return named.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))
