"""Jobs that apply the delivery lines (table ``remessa_linha``) to the stage
tables under ``root``, writing their results as published table versions."""

from __future__ import annotations

import os
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registro.operators import changes as C
from registro.operators import delivery as D
from registro.operators.companies import company_documents
from registro.operators.delivery import ORIGIN
from registro.operators.extracts import extract_lines
from registro.operators.recovery import recovered_sites
from registro.operators.trusted import bridge_table, wide_table
from registro.plans.refresh import (
    STAGE_DATABASE,
    TRUSTED_DATABASE,
    Warehouse,
    default_warehouse,
    in_parallel,
    table_fingerprint,
)
from registro.schemas import KEY, LAYOUT_KEYS, LAYOUTS
from registro.sources.register import Register, table_path
from registro.sources.storage import shared_folder, work_folder, write_parquet

HISTORY_DATABASE = "cadastro_history"
HISTORY = "situacao_historico"
# The tables that deliveries change; the code lists stay as stored.
MERGED = ["empresa", "estabelecimento", "simples_mei"]


def _open(spark: SparkSession, folder: str | None) -> Warehouse:
    """The caller's warehouse, whose published tables the job carries on from.
    Without one, a new warehouse for this run, which starts from the stored
    tables: a trial that leaves the published ones and the catalog alone."""
    if folder:
        return Warehouse(spark, folder)
    return Warehouse(spark, os.path.join(default_warehouse(spark), "runs", uuid.uuid4().hex), in_catalog=False)


def _current(wh: Warehouse, reg: Register, layout: str) -> DataFrame:
    """The published stage table, or the stored one before the first delivery."""
    return reg.table(layout) if wh.manifest(STAGE_DATABASE, layout) is None else wh.read(STAGE_DATABASE, layout)


def _merge(wh: Warehouse, reg: Register, layout: str, delivery: str) -> dict:
    """Upsert one delivery into a stage table and return the manifest of the
    version it gave.  A delivery already applied is not applied again."""
    fingerprint = f"delivery:{table_fingerprint(wh.spark, table_path(reg.root, delivery))}"
    done = wh.finished(STAGE_DATABASE, layout, fingerprint)
    if done is not None:
        wh.show(STAGE_DATABASE, layout)
        return done
    lines, keys = reg.table(delivery), LAYOUT_KEYS[layout]
    write_parquet(D.incomplete_key_rows(lines, layout), os.path.join(wh.base, "quarantine", layout, uuid.uuid4().hex))
    stored = _current(wh, reg, layout)
    shared_folder(wh.spark)
    winners = D.winning_rows(lines, layout).checkpoint()
    replaced = D.by_delivered(stored.select(*keys), winners, keys, "left_semi").distinct().count()
    counts = {"new": winners.count() - replaced, "replaced": replaced}
    wh.publish(D.upsert(stored, winners, keys), STAGE_DATABASE, layout, fingerprint, counts)
    return wh.manifest(STAGE_DATABASE, layout)


def _merged(spark: SparkSession, root: str, layout: str, warehouse: str | None) -> DataFrame:
    done = _merge(_open(spark, warehouse), Register(spark, root), layout, "remessa_linha")
    return spark.read.parquet(done["version"])


def merge_delivery_sites(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Upsert delivered sites by KEY; rows with a NULL KEY part are written to
    a quarantine folder instead."""
    return _merged(spark, root, "estabelecimento", warehouse)


def merge_delivery_companies(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    return _merged(spark, root, "empresa", warehouse)


def merge_delivery_regimes(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    return _merged(spark, root, "simples_mei", warehouse)


def delivery_status_transitions(spark: SparkSession, root: str) -> DataFrame:
    reg = Register(spark, root)
    return D.delivery_status_transitions(reg.estabelecimento, reg.remessa_linha)


def delivery_capital_changes(spark: SparkSession, root: str) -> DataFrame:
    reg = Register(spark, root)
    return D.delivery_capital_changes(reg.empresa, reg.remessa_linha)


def _record_history(wh: Warehouse, reg: Register, delivery: str) -> dict:
    """Add a delivery's versions to the status history, which starts from the
    stored sites, and close the version that was current before."""
    fingerprint = f"delivery:{table_fingerprint(wh.spark, table_path(reg.root, delivery))}"
    done = wh.finished(HISTORY_DATABASE, HISTORY, fingerprint)
    if done is not None:
        wh.show(HISTORY_DATABASE, HISTORY)
        return done
    if wh.manifest(HISTORY_DATABASE, HISTORY) is None:
        stored = D.version_history(D.status_versions(reg.estabelecimento))
        wh.publish(stored, HISTORY_DATABASE, HISTORY, "stored sites")
    shared_folder(wh.spark)
    delivered = D.winning_rows(reg.table(delivery), "estabelecimento").checkpoint()
    history = D.apply_to_history(wh.read(HISTORY_DATABASE, HISTORY), delivered)
    wh.publish(history, HISTORY_DATABASE, HISTORY, fingerprint)
    return wh.manifest(HISTORY_DATABASE, HISTORY)


def site_status_history(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Every status each site has had, with the dates it held.  Given the same
    warehouse each month, the history keeps growing."""
    done = _record_history(_open(spark, warehouse), Register(spark, root), "remessa_linha")
    return spark.read.parquet(done["version"])


def apply_monthly_deliveries(
    spark: SparkSession,
    root: str,
    warehouse: str | None = None,
    deliveries: tuple[str, ...] = ("remessa_linha", "remessa_seguinte"),
) -> DataFrame:
    """Bring the register up to date with deliveries in order, each applied to
    the result of the one before, then rebuild the wide table and the bridge.

    Every step is a published version that names the delivery it applied, so a
    run that stopped is repeated with the same warehouse and skips what is
    done.  Returns, for each delivery and table, the keys it added and
    replaced and the table's rows afterwards."""
    wh, reg = _open(spark, warehouse), Register(spark, root)
    rows = []
    for number, delivery in enumerate(deliveries, 1):
        history = _record_history(wh, reg, delivery)
        merged = in_parallel(lambda layout: _merge(wh, reg, layout, delivery), MERGED)
        rows += [(number, layout, m["new"], m["replaced"], m["rows"]) for layout, m in zip(MERGED, merged)]
    rows.append((len(deliveries), "historico_situacao", None, None, history["rows"]))

    built_from = "|".join(m["version"] for m in merged)
    if wh.finished(TRUSTED_DATABASE, "dm_empresa", built_from) is None:
        wide = wide_table(**{layout: _current(wh, reg, layout) for layout in LAYOUTS})
        wh.publish(wide, TRUSTED_DATABASE, "dm_empresa", built_from)
    if wh.finished(TRUSTED_DATABASE, "dm_cnpj_por_cnae", built_from) is None:
        bridge = bridge_table(wh.read(TRUSTED_DATABASE, "dm_empresa"), _current(wh, reg, "cnae"))
        wh.publish(bridge, TRUSTED_DATABASE, "dm_cnpj_por_cnae", built_from)
    for name in ("dm_empresa", "dm_cnpj_por_cnae"):
        wh.show(TRUSTED_DATABASE, name)
        rows.append((len(deliveries), name, None, None, wh.manifest(TRUSTED_DATABASE, name)["rows"]))
    return spark.createDataFrame(
        rows, "remessa int, tabela string, novos bigint, substituidos bigint, linhas bigint"
    )


def export_company_documents(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Write one JSON line per company, with its sites and their activities,
    to a new folder; returns the records as saved."""
    reg = Register(spark, root)
    folder = folder or os.path.join(default_warehouse(spark), "exports", uuid.uuid4().hex)
    documents = company_documents(
        reg.empresa, reg.estabelecimento, reg.simples_mei, reg.municipio, reg.natureza_juridica
    )
    documents.write.mode("errorifexists").json(folder)
    return spark.read.schema(documents.schema).json(folder)


def site_relocations(spark: SparkSession, root: str) -> DataFrame:
    reg = Register(spark, root)
    return C.site_relocations(reg.estabelecimento, reg.table("remessa_seguinte"))


def capital_changes_by_legal_form(spark: SparkSession, root: str) -> DataFrame:
    reg = Register(spark, root)
    return C.capital_changes_by_legal_form(reg.empresa, reg.natureza_juridica, reg.table("remessa_seguinte"))


def delivery_column_profile(spark: SparkSession, root: str) -> DataFrame:
    reg = Register(spark, root)
    return C.column_profile({layout: reg.table(layout) for layout in LAYOUTS}, reg.remessa_linha)


def possible_successor_companies(spark: SparkSession, root: str, janela: int = 180) -> DataFrame:
    """Successors among the sites as they stand after both deliveries."""
    reg = Register(spark, root)
    sites = reg.estabelecimento
    for delivery in ("remessa_linha", "remessa_seguinte"):
        sites = D.upsert(sites, D.winning_rows(reg.table(delivery), "estabelecimento"), KEY)
    return C.possible_successors(sites, janela)


def deduplicate_estabelecimento(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """One row per KEY: the row with the latest status date (NULL lowest),
    with the number of copies.  Writes the deduplicated site table (layout
    columns) and returns KEY, date, status and copies."""
    shared_folder(spark)
    sites = Register(spark, root).estabelecimento
    columns = [c for c in sites.columns if c not in KEY]
    ordered = [F.col("dt_situacao_cadastral").isNotNull().alias("_has"), F.col("dt_situacao_cadastral").alias("_dt")]
    per_key = sites.groupBy(*KEY).agg(
        F.max(F.struct(*ordered, *columns)).alias("_r"), F.count(F.lit(1)).alias("copias")
    )
    per_key = per_key.select(*KEY, *[F.col(f"_r.{c}").alias(c) for c in columns], "copias").checkpoint()
    wh = Warehouse(spark, warehouse or default_warehouse(spark))
    wh.publish(per_key.select(*sites.columns), STAGE_DATABASE, "estabelecimento_unico", "dedup")
    return per_key.select(*KEY, "dt_situacao_cadastral", "situacao_cadastral", "copias")


def quarantine_malformed_lines(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Write the bad delivery lines to a quarantine folder and load the rest
    into the stage tables (one published version per layout); returns the
    bad lines with their reason."""
    lines = Register(spark, root).remessa_linha
    shared_folder(spark)
    bad_path = work_folder(spark, "quarantine", "lines", uuid.uuid4().hex)
    # Each line is classified once and saved by layout, so that a layout's load reads its own lines.
    sorted_path = work_folder(spark, "quarantine", "classified", uuid.uuid4().hex)
    by_layout = D.classify_lines(lines).withColumn("tabela", D.layout_of(F.col("arquivo")))
    by_layout.write.mode("errorifexists").partitionBy("tabela").parquet(sorted_path)
    classified = spark.read.schema(by_layout.schema).parquet(sorted_path)
    write_parquet(classified.where(F.col("motivo").isNotNull()).select(*ORIGIN, "motivo", "conteudo"), bad_path)
    quarantined = spark.read.parquet(bad_path)
    wh = Warehouse(spark, warehouse or default_warehouse(spark))
    run = uuid.uuid4().hex

    def load(layout: str) -> None:
        good = classified.where((F.col("tabela") == layout) & F.col("motivo").isNull()).select(*ORIGIN, "conteudo")
        wh.publish(D.parsed_delivery(good, layout).drop(*ORIGIN), f"{STAGE_DATABASE}_limpo", layout, run)

    in_parallel(load, list(LAYOUTS))
    return quarantined.select(*ORIGIN, "motivo")



def recover_damaged_sites(
    spark: SparkSession,
    root: str,
    warehouse: str | None = None,
    deliveries: tuple[str, ...] = ("remessa_linha", "remessa_seguinte"),
) -> DataFrame:
    """Site records that ingestion loses, put together again from the lines of each delivery
    and published as ``estabelecimento_recuperado``, ready for merging."""
    reg = Register(spark, root)
    found = [
        recovered_sites(reg.table(delivery)).select(F.lit(number).alias("remessa"), "*")
        for number, delivery in enumerate(deliveries, 1)
    ]
    wh = Warehouse(spark, warehouse or default_warehouse(spark))
    return wh.publish(reduce(DataFrame.union, found), STAGE_DATABASE, "estabelecimento_recuperado", f"stage:{root}")


def state_extracts(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Write an extract of the register for every state, as raw delivery files in
    ``<folder>/uf=<state>/tabela=<layout>``; returns the rows of each table in each."""
    folder = folder or os.path.join(default_warehouse(spark), "extracts", uuid.uuid4().hex)
    reg = Register(spark, root)
    # Files of even size: large states are split, small ones stay together.
    lines = extract_lines(reg.stage()).hint("rebalance", "uf", "tabela")
    lines.write.mode("errorifexists").partitionBy("uf", "tabela").text(folder)
    written = spark.read.schema("value string, uf string, tabela string").option("lineSep", "\n").text(folder)
    # A state without a name has the folder that Spark keeps for empty values.
    counts = written.groupBy(F.coalesce("uf", F.lit("")).alias("uf"), "tabela").agg(F.count(F.lit(1)).alias("_n"))
    states = reg.estabelecimento.where(F.col("uf").isNotNull()).select("uf").distinct()
    tables = states.select("uf", F.explode(F.array(*map(F.lit, LAYOUTS))).alias("tabela"))
    return tables.join(counts, ["uf", "tabela"], "left").select("uf", "tabela", F.coalesce("_n", F.lit(0)).alias("linhas"))
