"""Rows laid out so that filters on any of several columns skip most files.

A table sorted by one column lets Parquet's statistics skip files for filters on that
column alone.  Along a space-filling curve, rows near each other in all columns lie near
each other in the files, so each column's filters skip some.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.feature import QuantileDiscretizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from registro.operators.skew import ROW, with_row_position

# Each column is cut into 2**BITS ranges with about as many rows.
BITS = 8


def interleaved(ranks: list[Column], bits: int = BITS) -> Column:
    """One number from the lowest ``bits`` bits of each rank, taken in turns: the place on a Z-order curve."""
    n = len(ranks)
    moved = [
        F.shiftleft(F.shiftright(rank.cast("long"), bit).bitwiseAND(1), bit * n + n - 1 - i)
        for i, rank in enumerate(ranks)
        for bit in range(bits)
    ]
    return reduce(Column.bitwiseOR, moved)


def clustered(rows: DataFrame, by: list[str]) -> DataFrame:
    """The rows of a stored table, ordered along a curve through the numeric columns ``by``.

    Ranges of about equal size stand for the values, so that a few crowded years don't
    share one place.  NULL goes with the smallest values.  Rows at one place on the curve
    are split among tasks by their position in the stored files, however many they are."""
    placed = with_row_position(rows).select("*", *(F.coalesce(F.col(x), F.lit(0)).cast("double").alias(f"_value_{x}") for x in by))
    ranges = QuantileDiscretizer(
        numBucketsArray=[2**BITS] * len(by), inputCols=[f"_value_{x}" for x in by], outputCols=[f"_rank_{x}" for x in by]
    )
    placed = ranges.fit(placed).transform(placed).withColumn("_curve", interleaved([F.col(f"_rank_{x}") for x in by]))
    ordered = placed.select(*rows.columns, "_curve", ROW).repartitionByRange("_curve", ROW).sortWithinPartitions("_curve", ROW)
    return ordered.select(*rows.columns)


def files_by_month(stored: DataFrame, dates: list[str]) -> DataFrame:
    """For each month of each date column (integers YYYYMMDD): its rows, the files of the
    table, and how many of them a filter on that month has to read, by the least and
    greatest date in each.  Columns: coluna, ano_mes, linhas, arquivos, arquivos_lidos."""
    entries = F.array(*(F.struct(F.lit(x).alias("coluna"), F.expr(f"{x} div 100").alias("ano_mes")) for x in dates))
    listed = stored.select(F.col("_metadata.file_path").alias("_file"), F.inline(entries)).where("ano_mes is not null")
    in_file = Window.partitionBy("coluna", "_file")
    cells = listed.groupBy("coluna", "_file", "ano_mes").agg(F.count(F.lit(1)).alias("_rows")).select(
        "*",
        (F.col("ano_mes") == F.min("ano_mes").over(in_file)).cast("int").alias("_first"),
        (F.col("ano_mes") == F.max("ano_mes").over(in_file)).cast("int").alias("_last"),
    )
    months = cells.groupBy("coluna", "ano_mes").agg(F.sum("_rows").alias("linhas"), F.sum("_first").alias("_first"), F.sum("_last").alias("_last"))
    # A file is read from its first month to its last: running sums tell, without pairs.
    so_far = Window.partitionBy("coluna").orderBy("ano_mes").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return months.select(
        "coluna",
        "ano_mes",
        "linhas",
        F.sum("_first").over(Window.partitionBy("coluna")).alias("arquivos"),
        (F.sum(F.col("_first") - F.col("_last")).over(so_far) + F.col("_last")).alias("arquivos_lidos"),
    )
