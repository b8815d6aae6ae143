"""Reading the register's tables from a folder of Parquet files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from registro.schemas import check_identifier


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{check_identifier(name, 'table name')}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet``.  Filters and projections applied later
    are pushed into the scan by Catalyst."""
    return spark.read.parquet(table_path(root, name))


class Register:
    """Lazy accessors for the stage tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @property
    def empresa(self) -> DataFrame:
        return self.table("empresa")

    @property
    def estabelecimento(self) -> DataFrame:
        return self.table("estabelecimento")

    @property
    def simples_mei(self) -> DataFrame:
        return self.table("simples_mei")

    @property
    def cnae(self) -> DataFrame:
        return self.table("cnae")

    @property
    def municipio(self) -> DataFrame:
        return self.table("municipio")

    @property
    def natureza_juridica(self) -> DataFrame:
        return self.table("natureza_juridica")

    @property
    def pais(self) -> DataFrame:
        return self.table("pais")

    @property
    def remessa_linha(self) -> DataFrame:
        return self.table("remessa_linha")

    def stage(self) -> dict[str, DataFrame]:
        from registro.schemas import LAYOUTS

        return {name: self.table(name) for name in LAYOUTS}
