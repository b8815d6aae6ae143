"""Extracts of the register for one state each, in the layout in which it is delivered."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from registro.operators.activities import code_rows
from registro.operators.skew import ROW, salted_join, with_row_position
from registro.schemas import LAYOUTS
from registro.sources.delimited import ENCODING


def delivery_line(layout: str) -> Column:
    """A row as the register delivers it: every field quoted, NULL as an empty one.  Line
    breaks become spaces and characters outside the encoding question marks."""
    def field(name: str) -> Column:
        text = F.regexp_replace(F.regexp_replace(F.col(name).cast("string"), r"[\r\n]+", " "), r"[^\x{00}-\x{FF}]", "?")
        return F.concat(F.lit('"'), F.coalesce(F.replace(text, F.lit('"'), F.lit('""')), F.lit("")), F.lit('"'))

    line = F.concat_ws(";", *map(field, LAYOUTS[layout].names))
    return F.encode(line, ENCODING).cast("string")


def state_rows(stage: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The rows of each stage table that belong to a state, with ``_uf``: its sites, their
    companies and regimes, and the codes that these rows use.  Rows that several states
    need are in each of them."""
    sites = stage["estabelecimento"].where(F.col("uf").isNotNull())
    held = sites.withColumn("_uf", F.col("uf"))

    def used(rows: DataFrame, column: str) -> DataFrame:
        return rows.select("_uf", F.col(column).alias("codigo")).distinct()

    def of_companies(layout: str) -> DataFrame:
        companies = held.select("_uf", "cnpj_basico").distinct()
        return salted_join(with_row_position(stage[layout]), companies, ["cnpj_basico"], [ROW]).drop(ROW)

    found = {"empresa": of_companies("empresa"), "estabelecimento": held, "simples_mei": of_companies("simples_mei")}
    codes = {
        "cnae": used(code_rows(held, ["_uf"]), "codigo"),
        "municipio": used(held, "municipio"),
        "natureza_juridica": used(found["empresa"], "natureza_juridica"),
        "pais": used(held, "pais"),
    }
    return found | {layout: stage[layout].join(rows, "codigo") for layout, rows in codes.items()}


def extract_lines(stage: dict[str, DataFrame]) -> DataFrame:
    """All lines of all extracts: uf, tabela and value."""
    lines = [
        rows.select(F.col("_uf").alias("uf"), F.lit(layout).alias("tabela"), delivery_line(layout).alias("value"))
        for layout, rows in state_rows(stage).items()
    ]
    return reduce(DataFrame.union, lines)
