"""What a delivery changes: moved sites, capital by legal form, the make-up of
each column, and companies that seem to carry on a closed one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from registro.functions.dates import to_day
from registro.functions.money import parse_money
from registro.functions.text import squash_spaces
from registro.operators.delivery import winning_rows
from registro.operators.reports import CLOSED
from registro.operators.skew import ROW, with_row_position
from registro.schemas import KEY, LAYOUTS
from registro.sources.delimited import parse_lines

TOTAL = "decimal(38,2)"
# Rows whose values one task counts at a time; nearly all may differ.
ROWS_IN_A_TASK = 250_000


def site_relocations(sites: DataFrame, lines: DataFrame) -> DataFrame:
    """Sites that a delivery moves to another municipality or state, by state
    of origin and destination.  An unknown place on either side is no move."""
    delivered = winning_rows(lines, "estabelecimento").select(
        *KEY, F.col("uf").alias("uf_destino"), F.col("municipio").alias("_municipio")
    )
    stored = sites.select(*KEY, F.col("uf").alias("uf_origem"), "municipio").distinct()
    moved = F.coalesce(F.col("municipio") != F.col("_municipio"), F.lit(False)) | F.coalesce(
        F.col("uf_origem") != F.col("uf_destino"), F.lit(False)
    )
    moves = stored.join(delivered, KEY).where(moved).select(*KEY, "uf_origem", "uf_destino").distinct()
    return moves.groupBy("uf_origem", "uf_destino").agg(F.count(F.lit(1)).alias("sites"))


def capital_changes_by_legal_form(empresa: DataFrame, natureza_juridica: DataFrame, lines: DataFrame) -> DataFrame:
    """Declared capital of each legal form before and after a delivery, and
    how much of it new companies bring."""
    capital = parse_money(F.col("capital_social")).alias("capital")
    delivered = winning_rows(lines, "empresa").select("cnpj_basico", "natureza_juridica", capital)
    replaced = delivered.select("cnpj_basico", F.lit(True).alias("_replaced"))
    known = empresa.select("cnpj_basico", F.lit(True).alias("_known")).distinct()
    none = F.lit(None).cast("decimal(16,2)")
    before = (
        empresa.select("cnpj_basico", "natureza_juridica", capital)
        .join(replaced, "cnpj_basico", "left")
        .select(
            "natureza_juridica",
            F.col("capital").alias("antes"),
            F.when(F.col("_replaced").isNull(), F.col("capital")).alias("depois"),
            none.alias("novas"),
        )
    )
    after = delivered.join(known, "cnpj_basico", "left").select(
        "natureza_juridica",
        none.alias("antes"),
        F.col("capital").alias("depois"),
        F.when(F.col("_known").isNull(), F.col("capital")).alias("novas"),
    )
    totals = (
        before.unionByName(after)
        .groupBy("natureza_juridica")
        .agg(*[F.coalesce(F.sum(c), F.lit(0)).cast(TOTAL).alias(c) for c in ("antes", "depois", "novas")])
    )
    described = natureza_juridica.groupBy(F.col("codigo").alias("natureza_juridica")).agg(
        F.min("descricao").alias("descricao")
    )
    return totals.join(described, "natureza_juridica", "left").select(
        "natureza_juridica",
        "descricao",
        "antes",
        "depois",
        (F.col("depois") - F.col("antes")).cast(TOTAL).alias("variacao"),
        "novas",
    )


def _dealt(rows: DataFrame) -> DataFrame:
    """``rows`` in so many parts that none is large, however large files are."""
    parts = 1 + rows.count() // ROWS_IN_A_TASK
    return with_row_position(rows).repartition(parts, ROW).drop(ROW) if parts > 1 else rows


def _values(rows: DataFrame, layout: str, delivered: int) -> DataFrame:
    """One row for each column value, counted before anything is shuffled."""
    cells = [F.struct(F.lit(f.name).alias("coluna"), F.col(f.name).cast("string").alias("valor")) for f in LAYOUTS[layout].fields]
    return (
        _dealt(rows).select(F.explode(F.array(*cells)).alias("c"))
        .select(F.lit(layout).alias("tabela"), "c.coluna", "c.valor")
        .groupBy("tabela", "coluna", "valor")
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("delivered", F.lit(delivered))
    )


def column_profile(stored: dict[str, DataFrame], lines: DataFrame) -> DataFrame:
    """Rows, NULLs and distinct values of every column, stored and delivered,
    and how many delivered values were never seen before: a shifted or
    truncated delivery stands out before it is applied."""
    spark = lines.sparkSession
    names = [(layout, f.name) for layout in stored for f in LAYOUTS[layout].fields]
    # A column of an empty table still has its row, of zeros.
    values = spark.createDataFrame(names, "tabela string, coluna string").select(
        "*", F.lit(None).cast("string").alias("valor"), F.lit(0).cast("bigint").alias("n"), F.lit(0).alias("delivered")
    )
    for layout, rows in stored.items():
        values = values.unionByName(_values(rows, layout, 0)).unionByName(_values(parse_lines(lines, layout), layout, 1))
    here, there = F.col("delivered") == 0, F.col("delivered") == 1
    by_value = values.groupBy("tabela", "coluna", "valor").agg(
        F.coalesce(F.sum(F.when(here, F.col("n"))), F.lit(0)).alias("a"),
        F.coalesce(F.sum(F.when(there, F.col("n"))), F.lit(0)).alias("b"),
    )
    value, a, b = F.col("valor").isNotNull(), F.col("a"), F.col("b")
    return by_value.groupBy("tabela", "coluna").agg(
        F.sum(a).alias("linhas"),
        F.sum(F.when(value, 0).otherwise(a)).cast("bigint").alias("nulos"),
        F.count_if(value & (a > 0)).alias("distintos"),
        F.sum(b).alias("linhas_remessa"),
        F.sum(F.when(value, 0).otherwise(b)).cast("bigint").alias("nulos_remessa"),
        F.count_if(value & (b > 0)).alias("distintos_remessa"),
        F.count_if(value & (b > 0) & (a == 0)).alias("ineditos"),
    )


def _same_text(text: Column) -> Column:
    return squash_spaces(F.upper(text))


def possible_successors(sites: DataFrame, janela: int = 180) -> DataFrame:
    """Pairs of a closed site and a site of another company with the same
    address and activity that opened up to ``janela`` days after the closure.

    Days are cut into periods a little longer than the window, so a closure
    meets only the openings of its own and the next period, however many
    companies share an address."""
    place = ["cep", "_logradouro", "_numero", "_complemento", "cnae_fiscal_principal"]
    located = sites.select(
        *KEY,
        "cep",
        F.nullif(_same_text(F.col("logradouro")), F.lit("")).alias("_logradouro"),
        F.nullif(_same_text(F.col("numero")), F.lit("")).alias("_numero"),
        F.coalesce(_same_text(F.col("complemento")), F.lit("")).alias("_complemento"),
        "cnae_fiscal_principal",
        F.when(F.col("situacao_cadastral") == CLOSED, F.unix_date(to_day(F.col("dt_situacao_cadastral")))).alias("closed"),
        F.unix_date(to_day(F.col("dt_inicio_atividade"))).alias("opened"),
    )
    period = janela + 1
    closures = located.where(F.col("closed").isNotNull()).select(*KEY, *place, "closed").distinct()
    first = F.floor(F.col("closed") / period)
    closures = closures.withColumn("_period", F.explode(F.array(first, first + 1)))
    openings = (
        located.where(F.col("opened").isNotNull())
        .select(*[F.col(k).alias(k.replace("cnpj", "novo")) for k in KEY], *place, "opened")
        .distinct()
        .withColumn("_period", F.floor(F.col("opened") / period))
    )
    days = F.col("opened") - F.col("closed")
    return (
        closures.join(openings, [*place, "_period"])
        .where((F.col("cnpj_basico") != F.col("novo_basico")) & days.between(0, janela))
        .groupBy(*KEY, *[k.replace("cnpj", "novo") for k in KEY])
        .agg(F.min(days).alias("dias"))
    )
