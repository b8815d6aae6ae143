"""Joins that stay balanced when one key holds a large share of the rows.

A national chain can own a third of all sites, so a plain sort-merge join on
the company root would send that root's rows to one task.  ``salted_join``
finds the heaviest keys with a pre-aggregated count, spreads their rows over
``buckets`` sub-keys on the large side and copies the matching rows of the
small side to every sub-key.  Other keys join as usual.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registro.sources.storage import shared_folder

# Bits of the filter in ``marked``: 2 MB, whatever the number of ids.
FILTER_BITS = 1 << 24

_SALT = "_salt"
_HOT = "_hot"
_MET = "_met"


def broadcast_if_small(df: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """Hint a broadcast only after checking the table has at most ``max_rows``
    rows; a larger table is returned as is and joins by shuffle.  Meant for
    small derived tables (one row per state, per small group), which are
    checkpointed first so the check does not compute them twice."""
    shared_folder(df.sparkSession)
    small = df.checkpoint()
    return F.broadcast(small) if has_at_most(small, max_rows) else small


def has_at_most(df: DataFrame, rows: int) -> bool:
    return df.limit(rows + 1).count() <= rows


def marked(docs: DataFrame, ids: DataFrame, by: str) -> DataFrame:
    """Adds ``_marked``, which is true for all rows whose ``by`` is in ``ids`` and few others:
    a bitmap of hashed ids tells, so that most rows are decided where they are read."""
    place = F.pmod(F.xxhash64(by), F.lit(FILTER_BITS))
    bits = ids.select(place.alias("_place")).groupBy(F.expr("bitmap_bucket_number(_place)").alias("_bucket"))
    bits = bits.agg(F.expr("bitmap_construct_agg(bitmap_bit_position(_place))").alias("_bits"))
    byte = F.conv(F.hex(F.expr("substring(_bits, int(bitmap_bit_position(_place) div 8) + 1, 1)")), 16, 10).cast("int")
    is_set = F.expr("shiftright(_byte, int(bitmap_bit_position(_place) % 8)) % 2 = 1")
    placed = docs.withColumn("_place", place).withColumn("_bucket", F.expr("bitmap_bucket_number(_place)"))
    found = placed.join(F.broadcast(bits), "_bucket", "left").withColumn("_byte", byte).withColumn("_marked", F.coalesce(is_set, F.lit(False)))
    return found.select(*docs.columns, "_marked")


ROW = "_row"


def with_row_position(df: DataFrame) -> DataFrame:
    """Add ``_row``, a value that differs between rows, even between exact
    copies, and is the same when a task is recomputed: a hash of the source
    file and the row's position in it (file scans only).  It keeps filters
    pushable, unlike a generated id.  Other inputs get a hash of the row,
    which spreads everything but exact copies."""
    try:
        position = F.xxhash64(F.col("_metadata.file_path"), F.col("_metadata.row_index"))
        return df.select("*", position.alias(ROW))
    except AnalysisException:
        return df.select("*", F.xxhash64(*df.columns).alias(ROW))


def heavy_keys(df: DataFrame, keys: list[str], min_rows: int) -> DataFrame:
    """Keys with at least ``min_rows`` rows, so at most one for every ``min_rows`` rows of
    ``df``.  Counting is partial per partition before the shuffle, so the hot key
    itself does not skew this step.  The same rows always give the same keys."""
    return df.groupBy(*keys).count().where(F.col("count") >= min_rows).select(*keys, F.lit(True).alias(_HOT))


def salted_join(
    large: DataFrame,
    small: DataFrame,
    keys: list[str],
    spread_by: list[str],
    how: str = "inner",
    buckets: int = 64,
    min_rows: int = 100_000,
    hot: DataFrame | None = None,
    shuffled: bool = False,
) -> DataFrame:
    """Equi-join ``large`` with ``small`` on ``keys``, splitting heavy keys.

    ``spread_by`` are columns of ``large`` that vary within a key (for sites,
    the site number and check digits); their hash picks the sub-key, so the
    split is deterministic and a retried task rebuilds the same rows.  The
    heavy-key list is broadcast: it has at most one row for every ``min_rows`` rows.
    ``how`` is 'inner', 'left', 'left_semi', 'left_anti' or 'right' (each row
    of ``large`` meets exactly one copy of its key's ``small`` rows, so the
    first four keep their meaning).  For 'right', a heavy key has rows in
    ``large`` by definition, so its copies that met none are dropped and only
    other keys' unmatched rows stay.  ``hot`` may carry a heavy-key list
    computed once for several joins; it must come from ``large``'s own rows.
    ``shuffled`` keeps ``small`` off the driver: Spark broadcasts what it takes for small,
    but doesn't count the rows that an ``explode`` before it has made.
    """
    if how not in ("inner", "left", "left_semi", "left_anti", "right"):
        raise ValueError("salted_join supports inner, left, left_semi, left_anti and right joins")
    hot = F.broadcast(heavy_keys(large, keys, min_rows) if hot is None else hot)
    salted_large = (
        large.join(hot, keys, "left")
        .withColumn(
            _SALT,
            F.when(F.col(_HOT), F.pmod(F.xxhash64(*spread_by), F.lit(buckets))).otherwise(F.lit(0)).cast("int"),
        )
        .drop(_HOT)
    )
    salted_small = (
        small.join(hot, keys, "left")
        .withColumn(
            _SALT,
            F.explode(F.when(F.col(_HOT), F.sequence(F.lit(0), F.lit(buckets - 1))).otherwise(F.array(F.lit(0)))),
        )
    )
    if how == "right":
        joined = salted_large.withColumn(_MET, F.lit(True)).join(salted_small, keys + [_SALT], "right")
        return joined.where(F.col(_MET).isNotNull() | F.col(_HOT).isNull()).drop(_MET, _HOT, _SALT)
    salted_small = salted_small.drop(_HOT)
    if how in ("left_semi", "left_anti"):
        salted_small = salted_small.select(*keys, _SALT)
    salted_small = salted_small.hint("merge") if shuffled else salted_small
    return salted_large.join(salted_small, keys + [_SALT], how).drop(_SALT)
