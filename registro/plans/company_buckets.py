"""The large stage tables stored by company, so that joins on it need no shuffle.

Each monthly wide table joins companies, sites and regimes on the company root.  Saved once
in the same buckets of that root, and sorted by it, they are joined bucket by bucket where
they lie.  A chain with very many sites would fill one bucket: such companies are saved
apart, and their rows are spread over tasks as usual."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from registro.operators.delivery import by_delivered
from registro.operators.skew import heavy_keys
from registro.operators.trusted import wide_table
from registro.plans.refresh import default_warehouse
from registro.schemas import LOOKUPS
from registro.sources.register import Register
from registro.sources.storage import ensure_database, shared_folder, write_parquet

DATABASE = "cadastro_por_empresa"
LARGE = ["empresa", "estabelecimento", "simples_mei"]
ROWS_IN_A_BUCKET = 1_000_000


class CompanyBuckets:
    """The stage tables of one delivery, by company.  Each is a new catalog table."""

    def __init__(self, spark: SparkSession, root: str, heavy_rows: int = 100_000, rows_in_a_bucket: int = ROWS_IN_A_BUCKET):
        """Save the tables under ``root``: one file for each bucket, at most as many as Spark allows."""
        shared_folder(spark)
        self.spark, self.reg = spark, Register(spark, root)
        tables = {name: self.reg.table(name) for name in LARGE}
        heavy = heavy_keys(tables["estabelecimento"], ["cnpj_basico"], heavy_rows).union(heavy_keys(tables["simples_mei"], ["cnpj_basico"], heavy_rows))
        self.heavy = heavy.select("cnpj_basico").distinct().checkpoint()
        limit = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
        buckets = min(limit, 1 + tables["estabelecimento"].count() // rows_in_a_bucket)
        run = uuid.uuid4().hex
        folder = os.path.join(default_warehouse(spark), "by_company", run)
        ensure_database(spark, DATABASE)
        self.names, self.apart = {}, {}
        for name, rows in tables.items():
            self.names[name] = f"{DATABASE}.{name}_{run}"
            ordinary = by_delivered(rows, self.heavy, ["cnpj_basico"], "left_anti").repartition(buckets, "cnpj_basico")
            writer = ordinary.write.bucketBy(buckets, "cnpj_basico").sortBy("cnpj_basico")
            writer.option("path", os.path.join(folder, name)).saveAsTable(self.names[name])
            self.apart[name] = os.path.join(folder, f"{name}_heavy")
            write_parquet(by_delivered(rows, self.heavy, ["cnpj_basico"], "left_semi"), self.apart[name])

    def ordinary(self, lookups: dict[str, DataFrame]) -> DataFrame:
        """The wide table without heavy companies: no shuffle of the large tables."""
        return wide_table(**{name: self.spark.table(table) for name, table in self.names.items()}, **lookups, by_company=True)

    def wide(self) -> DataFrame:
        """The whole wide table."""
        lookups = {name: self.reg.table(name) for name in LOOKUPS}
        heavy = wide_table(**{name: self.spark.read.parquet(path) for name, path in self.apart.items()}, **lookups)
        return self.ordinary(lookups).unionByName(heavy)

    def drop(self) -> None:
        """Take the tables out of the catalog; their files stay."""
        for table in self.names.values():
            self.spark.sql(f"DROP TABLE {table}")
