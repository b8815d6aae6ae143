"""Jobs that build the trusted layer and the standard reports from a folder of
stage tables.  Each takes a session and the folder and returns a DataFrame."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from registro.operators import capital, keyword_index, layout, reports
from registro.operators.trusted import bridge_table, site_activities, wide_table
from registro.plans.refresh import REPORTS_DATABASE, TRUSTED_DATABASE, Warehouse, default_warehouse
from registro.plans.snapshots import Snapshots
from registro.sources.register import Register


def wide_from_stage(reg: Register) -> DataFrame:
    return wide_table(
        reg.empresa,
        reg.estabelecimento,
        reg.simples_mei,
        reg.cnae,
        reg.municipio,
        reg.natureza_juridica,
        reg.pais,
    )


def activities_from_stage(reg: Register, distinct: bool = True) -> DataFrame:
    """Described activities of every site.  Reports join it to the wide table
    by KEY, which drops the sites without a company exactly as the bridge does,
    without first building the whole wide table.  Reports that only test
    whether a site has a matching activity skip the set's distinct."""
    return site_activities(reg.estabelecimento, reg.cnae, distinct)


def build_dm_empresa(
    spark: SparkSession, root: str, database: str = TRUSTED_DATABASE, warehouse: str | None = None
) -> DataFrame:
    """Build the wide table from the stage tables under ``root`` and publish
    it as the new version of ``database.dm_empresa`` (Parquet, registered in
    the catalog); returns the saved table."""
    wh = Warehouse(spark, warehouse or default_warehouse(spark))
    wide = wide_from_stage(Register(spark, root))
    return wh.publish(wide, database, "dm_empresa", f"stage:{root}")


PERIOD_COLUMNS = ["dt_inicio_atividade", "dt_situacao_cadastral", "municipio"]


def build_dm_empresa_por_periodo(
    spark: SparkSession, root: str, database: str = TRUSTED_DATABASE, warehouse: str | None = None, rows_in_a_file: int = 1_000_000
) -> DataFrame:
    """Publish the wide table a second time, laid out by start date, status date and
    municipality together, as ``database.dm_empresa_por_periodo``.  It has the same rows, and
    reports over a few months or one place skip most of its files."""
    base = warehouse or default_warehouse(spark)
    wide = build_dm_empresa(spark, root, database, base)
    return Warehouse(spark, base).publish(
        layout.clustered(wide, PERIOD_COLUMNS), database, "dm_empresa_por_periodo", f"stage:{root}", rows_in_a_file=rows_in_a_file
    )


def period_files(spark: SparkSession, root: str) -> DataFrame:
    """How many files of ``dm_empresa_por_periodo`` a report over each month reads, to tell
    whether the layout still serves the reports or files are too large."""
    stored = build_dm_empresa_por_periodo(spark, root)
    return layout.files_by_month(stored, PERIOD_COLUMNS[:2])


def build_dm_cnpj_por_cnae(
    spark: SparkSession, root: str, database: str = TRUSTED_DATABASE, warehouse: str | None = None
) -> DataFrame:
    """Build and publish the wide table, then build the bridge from the saved
    wide table and publish it as ``database.dm_cnpj_por_cnae``."""
    base = warehouse or default_warehouse(spark)
    wide = build_dm_empresa(spark, root, database, base)
    bridge = bridge_table(wide, Register(spark, root).cnae)
    return Warehouse(spark, base).publish(bridge, database, "dm_cnpj_por_cnae", f"stage:{root}")


def report_active_industries(spark: SparkSession, root: str) -> DataFrame:
    reg = Register(spark, root)
    return reports.active_industries(wide_from_stage(reg), activities_from_stage(reg, distinct=False))


def report_closed_commerce(spark: SparkSession, root: str) -> DataFrame:
    reg = Register(spark, root)
    return reports.closed_commerce(wide_from_stage(reg), activities_from_stage(reg, distinct=False))


def report_new_registrations(spark: SparkSession, root: str) -> DataFrame:
    return reports.new_registrations(wide_from_stage(Register(spark, root)))


def report_higher_education_openings(spark: SparkSession, root: str) -> DataFrame:
    reg = Register(spark, root)
    return reports.higher_education_openings(wide_from_stage(reg), activities_from_stage(reg))


def report_capital_by_activity(spark: SparkSession, root: str) -> DataFrame:
    reg = Register(spark, root)
    return reports.capital_by_activity(wide_from_stage(reg), activities_from_stage(reg))


def report_capital_by_legal_form(spark: SparkSession, root: str) -> DataFrame:
    return reports.capital_by_legal_form(wide_from_stage(Register(spark, root)))


def sector_cohort_counts(spark: SparkSession, root: str) -> DataFrame:
    reg = Register(spark, root)
    return reports.sector_cohort_counts(wide_from_stage(reg), activities_from_stage(reg, distinct=False))


def active_industries_monthly_stock(spark: SparkSession, root: str) -> DataFrame:
    reg = Register(spark, root)
    return reports.active_industries_monthly_stock(wide_from_stage(reg), activities_from_stage(reg, distinct=False))


def capital_cube(spark: SparkSession, root: str, database: str = REPORTS_DATABASE, warehouse: str | None = None) -> DataFrame:
    """Counts, sums and means of share capital by start year, state, legal form and size
    class, with all subtotals, saved as ``database.capital_cubo`` for dashboards."""
    wh = Warehouse(spark, warehouse or default_warehouse(spark))
    cells = capital.capital_cells(wide_from_stage(Register(spark, root)))
    return wh.publish(capital.capital_cube(cells), database, "capital_cubo", f"stage:{root}")


WORDS, BITMAPS, SITES = "palavras", "sites_por_codigo", "sites_numerados"


def activity_keyword_index(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """The words of the activity descriptions, with the codes and sites that each selects.
    The index is saved in ``folder``, all its tables at once; see ``indexed_sites``."""
    reg = Register(spark, root)
    store = Snapshots(spark, folder or os.path.join(default_warehouse(spark), "activity_index", uuid.uuid4().hex))
    layers = {WORDS: store.layer(WORDS, keyword_index.description_words(reg.cnae)), SITES: store.layer(SITES, keyword_index.numbered_sites(reg.estabelecimento))}
    layers[BITMAPS] = store.layer(BITMAPS, keyword_index.code_bitmaps(spark.read.parquet(layers[SITES]["rows"])))
    store.publish(layers, replace=True)
    counts = keyword_index.keyword_counts(store.read(WORDS), store.read(BITMAPS))
    return counts.select("palavra", "codigos", "sites", "principais")


def indexed_sites(spark: SparkSession, folder: str, palavra: str) -> DataFrame:
    """KEYs of the sites with an activity whose description has the word ``palavra``, by the
    index saved in ``folder``."""
    store = Snapshots(spark, folder)
    return keyword_index.sites_of_word(store.read(WORDS), store.read(BITMAPS), store.read(SITES), palavra)
