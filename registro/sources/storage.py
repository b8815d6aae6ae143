"""Where tables live: the shared work folder, Parquet writes and the catalog.

Tables are written as Parquet under a folder that every executor can reach.
Tables that last live under the session's ``spark.sql.warehouse.dir`` or a
folder the caller names; intermediate results go to the cluster's shared
``spark.checkpoint.dir``.  Writes always go to new folders; nothing written
earlier is replaced or removed.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from registro.schemas import check_identifier

# Parquet row groups of 128 MiB, the register's usual block size.
ROW_GROUP_BYTES = 128 * 1024 * 1024


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from the session.

    When it is unset on a local session (tests, a laptop) a fresh folder is
    taken so lineage can still be cut; a cluster must name it, since a
    machine-local folder would not be seen by the other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        return current
    if not sc.master.startswith("local"):
        raise ValueError("spark.checkpoint.dir must name a shared folder on a cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="registro-ckpt-"))
    return sc.getCheckpointDir()


def work_folder(spark: SparkSession, *parts: str) -> str:
    """A folder under the shared folder; ``parts`` name the job and table."""
    base = shared_folder(spark)
    return os.path.join(base, "registro", *parts)


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A folder no other run uses, for one run of a job."""
    return work_folder(spark, check_identifier(job, "job name"), uuid.uuid4().hex)


def ensure_database(spark: SparkSession, database: str) -> str:
    check_identifier(database, "database name")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    return database


def register_external(spark: SparkSession, database: str, name: str, folder: str) -> None:
    """Point the catalog's external table ``database.name`` at a Parquet
    folder.  A table whose columns changed is registered anew, so SQL sees the
    folder's columns; dropping an external entry leaves its files in place."""
    qualified = f"{check_identifier(database, 'database name')}.{check_identifier(name, 'table name')}"
    if spark.catalog.tableExists(qualified):
        if spark.catalog.getTable(qualified).tableType != "EXTERNAL":
            raise ValueError(f"{qualified} is a managed table or view; it is not replaced")
        if spark.table(qualified).schema.simpleString() == spark.read.parquet(folder).schema.simpleString():
            location = folder.replace("'", "\\'")
            spark.sql(f"ALTER TABLE `{database}`.`{name}` SET LOCATION '{location}'")
            spark.catalog.refreshTable(qualified)
            return
        spark.sql(f"DROP TABLE `{database}`.`{name}`")
    spark.catalog.createTable(qualified, path=folder, source="parquet")


def text_values(spark: SparkSession, folder: str) -> list[str]:
    """All lines of the small text files under ``folder``; none if the folder
    does not exist.  Any other failure to read it is raised."""
    try:
        return [r[0] for r in spark.read.option("recursiveFileLookup", "true").text(folder).collect()]
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return []


def write_parquet(df: DataFrame, path: str) -> None:
    """Write ``df`` as Parquet to a new folder; an existing folder is an error,
    never replaced."""
    (
        df.write.mode("errorifexists")
        .format("parquet")
        .option("parquet.block.size", ROW_GROUP_BYTES)
        .save(path)
    )
