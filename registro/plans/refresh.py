"""The monthly refresh: raw delivery files to the seven stage tables, then the
wide table and the bridge, and the standard reports over them.

Every table is written to a fresh version folder and then published: the
catalog entry is pointed at the new folder and a small manifest records the
version, the fingerprint of the inputs it was built from and its row count.
A stopped run therefore never leaves a half-written table visible, and a
resumed run can tell finished tables (manifest present, same inputs) from
missing or stale ones and rebuild only those and what depends on them.
"""

from __future__ import annotations

import hashlib
import json
import os
import time
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from registro.operators import reports
from registro.operators.trusted import bridge_table, wide_table
from registro.schemas import LAYOUTS, check_identifier, layout_schema
from registro.sources.delimited import read_layout_files
from registro.sources.storage import ROW_GROUP_BYTES, ensure_database, register_external, text_values

STAGE_DATABASE = "cadastro_stage"
# Tables read in place from a folder; apart, so that they never hide published stage tables.
FOLDER_DATABASE = "cadastro_folder"
TRUSTED_DATABASE = "cadastro_trusted"
REPORTS_DATABASE = "cadastro_reports"


class Warehouse:
    """Versioned tables under one shared folder, registered in the catalog."""

    def __init__(self, spark: SparkSession, base: str, in_catalog: bool = True):
        """Without ``in_catalog`` the tables stay in their folder, and the session's
        catalog keeps showing what it showed."""
        self.spark = spark
        self.base = base
        self.in_catalog = in_catalog
        # Manifests this instance wrote, so a job does not read them back.
        self._written: dict[tuple[str, str], dict] = {}

    def _dir(self, database: str, name: str) -> str:
        return os.path.join(self.base, check_identifier(database, "database name"), check_identifier(name, "table name"))

    def manifest(self, database: str, name: str) -> dict | None:
        """The latest finished version of a table, or None."""
        if (database, name) in self._written:
            return self._written[(database, name)]
        return max(self.manifests(database, name), key=lambda m: m["written_at"], default=None)

    def manifests(self, database: str, name: str) -> list[dict]:
        """All finished versions of a table, in no order."""
        return [json.loads(v) for v in text_values(self.spark, os.path.join(self._dir(database, name), "_manifests"))]

    def finished(self, database: str, name: str, fingerprint: str) -> dict | None:
        """The latest finished version built from the given inputs, or None."""
        same = [m for m in self.manifests(database, name) if m["fingerprint"] == fingerprint]
        return max(same, key=lambda m: m["written_at"], default=None)

    def publish(
        self, df: DataFrame, database: str, name: str, fingerprint: str, details: dict | None = None, rows_in_a_file: int = 0
    ) -> DataFrame:
        """Write ``df`` as a new version, add its manifest (without it the
        version is unfinished), then point the catalog at it, so the catalog
        never shows a version that a resumed run would build again.
        ``details`` are kept in the manifest.  With ``rows_in_a_file``, no file
        holds more rows.  Earlier versions and manifests are left in place."""
        stamp = f"{time.time_ns():020d}-{uuid.uuid4().hex}"
        version = os.path.join(self._dir(database, name), f"v-{stamp}")
        # Rows are counted as they are written, not read again for it.
        written = Observation()
        (
            df.observe(written, F.count(F.lit(1)).alias("rows"))
            .write.mode("errorifexists")
            .format("parquet")
            .option("parquet.block.size", ROW_GROUP_BYTES)
            .option("maxRecordsPerFile", rows_in_a_file)
            .save(version)
        )
        saved = self.spark.read.parquet(version)
        manifest = {
            "version": version,
            "fingerprint": fingerprint,
            "rows": written.get["rows"],
            "written_at": time.time_ns(),
            **(details or {}),
        }
        (
            self.spark.createDataFrame([(json.dumps(manifest),)], "value string")
            .coalesce(1)
            .write.mode("errorifexists")
            .text(os.path.join(self._dir(database, name), "_manifests", f"m-{stamp}"))
        )
        self._written[(database, name)] = manifest
        self.show(database, name)
        return saved

    def show(self, database: str, name: str) -> None:
        """Point the catalog at the latest finished version: a session may
        have ended before it did so, or keep no catalog between sessions."""
        if self.in_catalog:
            ensure_database(self.spark, database)
            register_external(self.spark, database, name, self.manifest(database, name)["version"])

    def read(self, database: str, name: str) -> DataFrame:
        """The published version of a table (pinned to its folder)."""
        m = self.manifest(database, name)
        if m is None:
            raise ValueError(f"table {database}.{name} has no finished version")
        return self.spark.read.parquet(m["version"])


def in_parallel(fn, items: list, workers: int = 4) -> list:
    """Run independent Spark jobs from a few driver threads (results in input
    order); the scheduler shares the executors between them."""
    with ThreadPoolExecutor(max_workers=max(1, min(workers, len(items)))) as pool:
        return list(pool.map(fn, items))


def default_warehouse(spark: SparkSession) -> str:
    """Where published tables live unless the caller names a folder: beside
    the catalog's own tables, so a later session finds them again."""
    return os.path.join(spark.conf.get("spark.sql.warehouse.dir"), "registro")


def _digest(*parts: str) -> str:
    return hashlib.sha256("\n".join(parts).encode("utf-8")).hexdigest()


def _summaries(files: DataFrame, *by: Column) -> list:
    """What tells two sets of files apart without reading them; combined on
    the executors, so that many files cost the driver one row for each set."""
    return (
        files.groupBy(*by)
        .agg(
            F.count(F.lit(1)).alias("files"),
            F.sum("length").alias("bytes"),
            F.bit_xor(F.xxhash64("path", "length", "modificationTime")).alias("names"),
        )
        .collect()
    )


def _files(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)


def file_fingerprints(spark: SparkSession, folder: str) -> dict[str, str]:
    """Fingerprint of each layout folder at or under ``folder``, from its
    files' names, sizes and modification times."""
    parent = F.element_at(F.split("path", "/"), -2)
    found = _summaries(_files(spark, folder).where(parent.isin(*LAYOUTS)), parent.alias("layout"))
    return {r.layout: _digest(str(r.files), str(r.bytes), str(r.names)) for r in found}


def table_fingerprint(spark: SparkSession, path: str) -> str:
    """Fingerprint of one stored table, from its files."""
    (r,) = _summaries(_files(spark, path))
    return _digest(str(r.files), str(r.bytes), str(r.names))


def check_layout_folders(spark: SparkSession, raw_root: str) -> dict[str, str]:
    """Make sure every layout folder exists and holds files (before anything
    is written) and return each folder's fingerprint, from one listing."""
    try:
        prints = file_fingerprints(spark, raw_root)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        raise FileNotFoundError(f"missing delivery folder {raw_root}") from exc
    missing = [name for name in LAYOUTS if name not in prints]
    if missing:
        raise FileNotFoundError(f"missing layout folders under {raw_root}: {missing}")
    return prints


def ingest_layout(
    spark: SparkSession,
    raw_root: str,
    layout: str,
    database: str = STAGE_DATABASE,
    warehouse: str | None = None,
) -> DataFrame:
    """Load one layout's raw delimited files (``<raw_root>/<layout>/``) into
    the typed stage table of the same name; returns the saved table."""
    layout_schema(layout)
    check_identifier(database, "database name")
    folder = os.path.join(raw_root, layout)
    wh = Warehouse(spark, warehouse or default_warehouse(spark))
    prints = file_fingerprints(spark, folder)
    if layout not in prints:
        raise FileNotFoundError(f"no files in {folder}")
    return wh.publish(read_layout_files(spark, folder, layout), database, layout, prints[layout])


def _counts(spark: SparkSession, rows: list[tuple[str, int]]) -> DataFrame:
    return spark.createDataFrame(rows, "tabela string, linhas bigint")


def snapshot_refresh(
    spark: SparkSession,
    raw_root: str,
    stage_database: str = STAGE_DATABASE,
    trusted_database: str = TRUSTED_DATABASE,
    warehouse: str | None = None,
    resume: bool = False,
    tables: list[str] | None = None,
) -> DataFrame:
    """Raw files to the seven stage tables, then dm_empresa, then
    dm_cnpj_por_cnae, each read back from what was saved.

    With ``resume`` a table whose manifest matches its inputs is kept and
    everything else (and everything downstream of a rebuilt table) is
    rewritten.  ``tables`` limits the run to a prefix of the nine tables, for
    a partial refresh.  Returns one row per table with its row count.
    """
    check_identifier(stage_database, "database name")
    check_identifier(trusted_database, "database name")
    order = list(LAYOUTS) + ["dm_empresa", "dm_cnpj_por_cnae"]
    wanted = order if tables is None else [t for t in order if t in tables]
    prints = check_layout_folders(spark, raw_root)
    wh = Warehouse(spark, warehouse or default_warehouse(spark))
    rebuilt: set[str] = set()
    counts = []

    def fresh(db: str, name: str, fp: str, upstream: list[str]) -> dict | None:
        if not resume or any(u in rebuilt for u in upstream):
            return None
        m = wh.manifest(db, name)
        if not m or m["fingerprint"] != fp:
            return None
        wh.show(db, name)
        return m

    def stage(layout: str) -> tuple[str, int]:
        done = fresh(stage_database, layout, prints[layout], [])
        if done is None:
            df = read_layout_files(spark, os.path.join(raw_root, layout), layout)
            wh.publish(df, stage_database, layout, prints[layout])
            rebuilt.add(layout)
            done = wh.manifest(stage_database, layout)
        return layout, done["rows"]

    # The seven layouts are independent: their jobs run side by side.
    counts.extend(in_parallel(stage, [x for x in LAYOUTS if x in wanted]))

    wide_print = _digest(*[prints[x] for x in LAYOUTS])
    if "dm_empresa" in wanted:
        done = fresh(trusted_database, "dm_empresa", wide_print, list(LAYOUTS))
        if done is None:
            stage = {x: wh.read(stage_database, x) for x in LAYOUTS}
            wide = wide_table(
                stage["empresa"], stage["estabelecimento"], stage["simples_mei"], stage["cnae"],
                stage["municipio"], stage["natureza_juridica"], stage["pais"],
            )
            wh.publish(wide, trusted_database, "dm_empresa", wide_print)
            rebuilt.add("dm_empresa")
            done = wh.manifest(trusted_database, "dm_empresa")
        counts.append(("dm_empresa", done["rows"]))

    bridge_print = _digest(wide_print, prints["cnae"])
    if "dm_cnpj_por_cnae" in wanted:
        done = fresh(trusted_database, "dm_cnpj_por_cnae", bridge_print, ["dm_empresa", "cnae"])
        if done is None:
            bridge = bridge_table(wh.read(trusted_database, "dm_empresa"), wh.read(stage_database, "cnae"))
            wh.publish(bridge, trusted_database, "dm_cnpj_por_cnae", bridge_print)
            done = wh.manifest(trusted_database, "dm_cnpj_por_cnae")
        counts.append(("dm_cnpj_por_cnae", done["rows"]))
    return _counts(spark, counts)


def resume_refresh(spark: SparkSession, raw_root: str, warehouse: str | None = None, **kw) -> DataFrame:
    """Finish a refresh that stopped midway over the same raw files."""
    return snapshot_refresh(spark, raw_root, warehouse=warehouse, resume=True, **kw)


def _stage_version(spark: SparkSession, database: str, name: str) -> str:
    """What tells the present files of a stage table in the catalog from others."""
    described = spark.sql(f"DESCRIBE TABLE EXTENDED `{database}`.`{name}`")
    return table_fingerprint(spark, described.where("col_name = 'Location'").first()["data_type"])


def register_stage(spark: SparkSession, root: str, database: str = FOLDER_DATABASE) -> None:
    """Register the seven stage tables found under ``root`` (``<name>.parquet``)
    as external catalog tables, without copying them."""
    ensure_database(spark, database)
    for name in LAYOUTS:
        register_external(spark, database, name, os.path.join(root, f"{name}.parquet"))


@dataclass(frozen=True)
class Model:
    """A published table: the stage tables and models it is built from, and how."""

    inputs: tuple[str, ...]
    build: Callable[..., DataFrame]


TRUSTED = ("dm_empresa", "dm_cnpj_por_cnae")
MODELS = {
    "dm_empresa": Model(tuple(LAYOUTS), lambda *stage: wide_table(**dict(zip(LAYOUTS, stage)))),
    "dm_cnpj_por_cnae": Model(("dm_empresa", "cnae"), bridge_table),
    "report_active_industries": Model(TRUSTED, reports.active_industries),
    "report_closed_commerce": Model(TRUSTED, reports.closed_commerce),
    "report_new_registrations": Model(TRUSTED[:1], reports.new_registrations),
    "report_higher_education_openings": Model(TRUSTED, reports.higher_education_openings),
    "report_capital_by_activity": Model(TRUSTED, reports.capital_by_activity),
    "report_capital_by_legal_form": Model(TRUSTED[:1], reports.capital_by_legal_form),
}


def materialize(
    spark: SparkSession,
    name: str,
    stage_database: str = STAGE_DATABASE,
    trusted_database: str = TRUSTED_DATABASE,
    warehouse: str | None = None,
    reports_database: str = REPORTS_DATABASE,
    rebuild: bool = False,
) -> DataFrame:
    """Bring one model up to date with the stage tables in the catalog and return it.

    Each model's manifest says which versions of its inputs it was built from.  A model
    whose inputs have changed since is built anew, after those among its inputs that have
    changed too; all others are kept.  ``rebuild`` builds the named model in any case,
    as is needed when its definition has changed.  Unknown names are refused first."""
    if name not in MODELS:
        raise ValueError(f"unknown model {name!r}; expected one of {sorted(MODELS)}")
    for database in (stage_database, trusted_database, reports_database):
        check_identifier(database, "database name")
    wh = Warehouse(spark, warehouse or default_warehouse(spark))
    stage = list(LAYOUTS)
    versions = dict(zip(stage, in_parallel(lambda x: _stage_version(spark, stage_database, x), stage)))
    tables = {x: spark.table(f"`{stage_database}`.`{x}`") for x in stage}

    def update(model: str) -> None:
        inputs = MODELS[model].inputs
        for x in inputs:
            if x not in versions:
                update(x)
        versions[model] = _digest(model, *(versions[x] for x in inputs))
        database = trusted_database if model in TRUSTED else reports_database
        last = wh.manifest(database, model)
        if last is None or last["fingerprint"] != versions[model] or (rebuild and model == name):
            built_from = {"inputs": {x: versions[x] for x in inputs}}
            wh.publish(MODELS[model].build(*(tables[x] for x in inputs)), database, model, versions[model], built_from)
        else:
            wh.show(database, model)
        tables[model] = wh.read(database, model)

    update(name)
    return tables[name]


def trusted_refresh(
    spark: SparkSession,
    root: str,
    database: str = TRUSTED_DATABASE,
    warehouse: str | None = None,
    stage_database: str = FOLDER_DATABASE,
) -> DataFrame:
    """Take the stage tables under ``root`` as the stage layer (registered in
    the catalog), build and save dm_empresa, then dm_cnpj_por_cnae from the
    saved wide table; returns both row counts."""
    base = warehouse or default_warehouse(spark)
    register_stage(spark, root, stage_database)
    for name in TRUSTED:
        materialize(spark, name, stage_database, database, base, rebuild=True)
    wh = Warehouse(spark, base)
    return _counts(
        spark,
        [(name, wh.manifest(database, name)["rows"]) for name in TRUSTED],
    )


REPORTS = [
    ("report_active_industries", "qtde_industrias_ativas"),
    ("report_closed_commerce", "qtde_comercios_fechados"),
    ("report_new_registrations", "qtde_cnpj_novos"),
    ("report_higher_education_openings", "qtde_cnpj_educacao_superior"),
    ("report_capital_by_activity", None),
    ("report_capital_by_legal_form", None),
]


def run_all_reports(
    spark: SparkSession,
    root: str,
    trusted_database: str = TRUSTED_DATABASE,
    reports_database: str = REPORTS_DATABASE,
    warehouse: str | None = None,
) -> DataFrame:
    """Refresh the trusted layer, then compute the six standard reports from
    that one published version and save each as its own table, in order.
    Returns (relatorio, linhas, total); total sums the count column of the
    four counting reports."""
    check_identifier(reports_database, "database name")
    base = warehouse or default_warehouse(spark)
    trusted_refresh(spark, root, trusted_database, base)
    wh = Warehouse(spark, base)
    trusted = {name: wh.read(trusted_database, name) for name in TRUSTED}
    summary = []
    fp = wh.manifest(trusted_database, "dm_empresa")["fingerprint"]
    for name, measure in REPORTS:
        model = MODELS[name]
        saved = wh.publish(model.build(*(trusted[x] for x in model.inputs)), reports_database, name, fp)
        totals = saved.agg(F.count(F.lit(1)), F.sum(measure) if measure else F.lit(None).cast("bigint")).first()
        summary.append((name, totals[0], totals[1]))
    return spark.createDataFrame(summary, "relatorio string, linhas bigint, total bigint")


# Analyst SQL run by default: how spread out the companies of each state are.
DEFAULT_ADHOC_SQL = """
WITH company AS (
    SELECT uf, cnpj_basico, count(DISTINCT municipio) AS municipalities
    FROM dm_empresa
    WHERE uf IS NOT NULL
    GROUP BY uf, cnpj_basico
)
SELECT uf, count(*) AS companies, sum(CAST(municipalities > 1 AS INT)) AS in_several_municipalities
FROM company
GROUP BY uf
ORDER BY uf
"""


def adhoc_sql_over_trusted(
    spark: SparkSession,
    root: str,
    sql: str = DEFAULT_ADHOC_SQL,
    database: str = TRUSTED_DATABASE,
    warehouse: str | None = None,
) -> DataFrame:
    """Refresh the trusted layer from the stage tables under ``root`` and run
    analyst SQL over it.  The trusted tables are visible to the SQL as
    ``dm_empresa`` and ``dm_cnpj_por_cnae`` (session views of the published
    versions) and the stage tables under their own names."""
    base = warehouse or default_warehouse(spark)
    trusted_refresh(spark, root, database, base)
    wh = Warehouse(spark, base)
    for name in LAYOUTS:
        spark.read.parquet(os.path.join(root, f"{name}.parquet")).createOrReplaceTempView(name)
    wh.read(database, "dm_empresa").createOrReplaceTempView("dm_empresa")
    wh.read(database, "dm_cnpj_por_cnae").createOrReplaceTempView("dm_cnpj_por_cnae")
    return spark.sql(sql)
