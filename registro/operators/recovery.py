"""Delivered records that were broken over several lines, or whose check digits can't be read.

Ingestion takes every line for a record of its own.  Here the double quotes tell where a
record ends: a line with an odd number of them opens or closes a text that holds a line feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from registro.functions.cnpj import expected_check_digits
from registro.operators.delivery import CLEAN_LINE, by_delivered, raw_fields
from registro.schemas import KEY, layout_schema
from registro.sources.delimited import ENCODING, decode_line, parse_lines
from registro.sources.storage import shared_folder

LAYOUT = "estabelecimento"
# Lines of a file are put in order in blocks of this many line numbers.
BLOCK = 100_000


def _with_open_quotes(lines: DataFrame, block: int) -> DataFrame:
    """Adds ``_turns``, the number of lines with an odd number of quotes in the file so far.

    They are counted per block of a file first, so a long file is spread over many tasks."""
    here = lines.withColumn("_block", F.floor(F.col("linha") / block))
    earlier = Window.partitionBy("arquivo").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = here.groupBy("arquivo", "_block").agg(F.sum("_odd").alias("_in_block"))
    blocks = blocks.select("arquivo", "_block", F.coalesce(F.sum("_in_block").over(earlier), F.lit(0)).alias("_before"))
    so_far = Window.partitionBy("arquivo", "_block").orderBy("linha").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return here.join(blocks, ["arquivo", "_block"]).withColumn("_turns", F.col("_before") + F.sum("_odd").over(so_far))


def recovered_sites(lines: DataFrame, block: int = BLOCK) -> DataFrame:
    """The site records of a delivery that span several lines or get their check digits
    computed: arquivo, linha (their first), linhas, dv_calculado and the layout's columns.

    Left out are records that never end, have another number of fields than the layout or mix
    quoted and unquoted text in a field, and those whose key stays incomplete.  That is
    decided on each line by itself, so one stray quote, which makes the rest of a file one
    record, doesn't bring that file together in one task."""
    shared_folder(lines.sparkSession)
    text = decode_line(F.col("conteudo"))
    quotes = F.length("_text") - F.length(F.replace("_text", F.lit('"'), F.lit("")))
    sites = lines.where(F.col("arquivo").startswith(f"{LAYOUT}/")).select("arquivo", "linha", text.alias("_text"))
    sites = _with_open_quotes(sites.withColumn("_odd", F.pmod(quotes, F.lit(2))), block)

    begins_inside = F.pmod(F.col("_turns") - F.col("_odd"), F.lit(2)) == 1
    ends_inside = F.pmod("_turns", F.lit(2)) == 1
    quote = lambda inside: F.when(inside, '"').otherwise("")
    # With the quotes that lie on other lines, a part of a good record is a clean line.
    whole = F.concat(quote(begins_inside), F.col("_text"), quote(ends_inside))
    fields = len(layout_schema(LAYOUT).fields)
    parts = sites.select(
        "arquivo", "linha", "_text", ends_inside.alias("_goes_on"), (begins_inside | ends_inside).alias("_part"),
        whole.rlike(CLEAN_LINE).alias("_clean"), raw_fields(whole).alias("_fields"),
        F.when(begins_inside | ends_inside, F.floor((F.col("_turns") + 1) / 2)).otherwise(-F.col("linha")).alias("_record"),
    )
    readable = F.coalesce(F.get("_fields", F.lit(KEY.index("cnpj_dv"))).rlike(r'\A"?[0-9]{1,18}"?\z'), F.lit(False))
    parts = parts.where(F.col("_part") | ~readable).withColumn("_fields", F.size("_fields")).checkpoint()

    record = ["arquivo", "_record"]
    good = parts.groupBy(*record).agg(
        F.min("_clean").alias("_clean"), F.min("_goes_on").alias("_endless"), (F.sum("_fields") - F.count(F.lit(1)) + 1).alias("_fields")
    ).where(F.col("_clean") & ~F.col("_endless") & (F.col("_fields") == fields))
    in_order = F.array_sort(F.collect_list(F.struct("linha", "_text")))
    joined = F.array_join(F.transform(in_order, lambda x: x["_text"]), "\n")
    records = by_delivered(parts, good, record, "left_semi").groupBy(*record).agg(
        F.min("linha").alias("linha"), F.count(F.lit(1)).alias("linhas"), F.encode(joined, ENCODING).alias("conteudo")
    )
    parsed = parse_lines(records, LAYOUT, ["arquivo", "linha", "linhas"])
    digits = expected_check_digits(F.col("cnpj_basico"), F.col("cnpj_ordem"))
    parsed = parsed.withColumns({"dv_calculado": F.col("cnpj_dv").isNull(), "cnpj_dv": F.coalesce("cnpj_dv", digits)})
    parsed = parsed.where((F.col("linhas") > 1) | F.col("dv_calculado")).dropna(subset=KEY)
    return parsed.select("arquivo", "linha", "linhas", "dv_calculado", *layout_schema(LAYOUT).names)
