"""Delivery lines as a stream.

The source is a folder where delivery lines ``(arquivo, linha, conteudo)``
land as Parquet files, in any order and batch size.  Three continuous jobs
read it:

* ``start_ingest``: parse each line by its layout and append the typed rows
  to that layout's stage table;
* ``start_closure_counts``: running distinct counts of closed sites per state
  and month, kept in the stream's state store;
* ``start_site_merge``: apply delivered sites to the site table, the line with
  the greatest (arquivo, linha) winning whatever the arrival order.

Each job adds its micro-batches to tables in snapshots (``plans.snapshots``): a batch is a
new layer of each table, published for all of them in one step, and a batch replayed after a
restart is skipped if it was published.  Together with the stream checkpoint a restart
neither loses nor repeats a line.  Tables with many layers are folded into one, so readers
open a bounded number of folders however long a stream runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from registro.functions.dates import is_eight_digit, year_month
from registro.operators.delivery import by_delivered, upsert, winning_rows
from registro.plans.snapshots import Snapshots
from registro.schemas import KEY, LAYOUTS, layout_schema
from registro.sources.delimited import parse_lines
from registro.sources.storage import shared_folder

LINE_SCHEMA = "arquivo string, linha bigint, conteudo binary"


def line_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(LINE_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def _start(stream_writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = stream_writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _batches(spark: SparkSession, folder: str, batch_id: int) -> Snapshots | None:
    """The tables that a stream adds to, or None if they have this batch already.  Batches
    are numbered in order, so the last one tells."""
    store = Snapshots(spark, folder)
    done = store.latest["applied"]
    return None if done and int(done[-1]) >= batch_id else store


def _add(store: Snapshots, batch_id: int, rows: dict[str, DataFrame]) -> None:
    store.publish({name: store.layer(name, df) for name, df in rows.items()}, str(batch_id), most_applied=1)


def _read(spark: SparkSession, folder: str, name: str, schema: str) -> DataFrame:
    """A table that a stream adds to; empty before its first batch."""
    store = Snapshots(spark, folder)
    return store.read(name) if name in store.latest["tables"] else spark.createDataFrame([], schema)


def _layout_ddl(layout: str) -> str:
    fields = layout_schema(layout).fields
    return "arquivo string, linha bigint, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in fields)


def start_ingest(
    spark: SparkSession, source: str, stage_root: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Parse every arriving line by its layout and append the rows, with
    their origin, to that layout's stage table under ``stage_root``."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        if (store := _batches(spark, stage_root, batch_id)) is None:
            return
        batch.persist()
        try:
            _add(store, batch_id, {layout: parse_lines(batch, layout) for layout in LAYOUTS})
        finally:
            batch.unpersist()

    return _start(line_stream(spark, source).writeStream.foreachBatch(write_batch), checkpoint, available_now)


def read_ingested(spark: SparkSession, stage_root: str, layout: str) -> DataFrame:
    """Rows a streaming ingest has appended for a layout: origin and the
    layout's columns."""
    return _read(spark, stage_root, layout, _layout_ddl(layout))


def closure_events(lines: DataFrame) -> DataFrame:
    rows = parse_lines(lines, "estabelecimento")
    when = F.col("dt_situacao_cadastral")
    return rows.where((F.col("situacao_cadastral") == 8) & is_eight_digit(when)).select(
        "uf", year_month(when).alias("ano_mes"), *KEY
    )


def start_closure_counts(
    spark: SparkSession, source: str, output: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Running count of distinct closed KEYs per (uf, ano_mes).

    No watermark: a line for an old month still counts whenever it arrives.
    Deduplication state is keyed by (uf, month, KEY); the counts of the groups
    a batch changed are written per batch id.
    """
    counts = (
        closure_events(line_stream(spark, source))
        .dropDuplicates(["uf", "ano_mes", *KEY])
        .groupBy("uf", "ano_mes")
        .agg(F.count(F.lit(1)).alias("fechamentos"))
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        if store := _batches(spark, output, batch_id):
            _add(store, batch_id, {"contagens": batch.withColumn("_batch", F.lit(batch_id).cast("long"))})

    return _start(counts.writeStream.outputMode("update").foreachBatch(write_batch), checkpoint, available_now)


def read_closure_counts(spark: SparkSession, output: str) -> DataFrame:
    """Latest count per (uf, ano_mes) over all emitted batches."""
    updates = _read(spark, output, "contagens", "uf string, ano_mes string, fechamentos bigint, _batch bigint")
    return updates.groupBy("uf", "ano_mes").agg(
        F.max_by("fechamentos", "_batch").cast("bigint").alias("fechamentos")
    )


SITES, ORIGINS = "estabelecimento", "origens"


def _newer(winners: DataFrame, merged: DataFrame) -> DataFrame:
    """Winners that come after the line that their KEY was merged from, if it was."""
    last = merged.groupBy(*KEY).agg(F.max(F.struct("arquivo", "linha")).alias("_last"))
    found = winners.join(last, KEY, "left").where("_last is null or struct(arquivo, linha) > _last")
    return found.select(winners.columns)


def start_site_merge(
    spark: SparkSession, source: str, stored: str, folder: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Upsert delivered sites, batch by batch, into a site table that starts
    as the Parquet table ``stored`` and is published in ``folder``.

    A batch writes the rows of the companies that it touches, and no others.
    The line that each KEY was merged from is kept, so that the one with the
    greatest (arquivo, linha) wins whatever order lines arrive in.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        if (store := _batches(spark, folder, batch_id)) is None:
            return
        shared_folder(spark)
        if not store.latest["tables"]:
            store.publish({SITES: {"rows": stored, "by": "cnpj_basico", "replaces": None}})
        winners = winning_rows(batch, SITES)
        if ORIGINS in store.latest["tables"]:
            winners = _newer(winners, store.read(ORIGINS))
        winners = winners.checkpoint()
        touched = winners.select("cnpj_basico").distinct().checkpoint()
        sites = by_delivered(store.read(SITES), touched, ["cnpj_basico"], "left_semi")
        layers = {
            SITES: store.layer(SITES, upsert(sites, winners, KEY), "cnpj_basico", touched),
            ORIGINS: store.layer(ORIGINS, winners.select(*KEY, "arquivo", "linha")),
        }
        store.publish(layers, str(batch_id), most_applied=1)

    return _start(line_stream(spark, source).writeStream.foreachBatch(write_batch), checkpoint, available_now)


def merged_sites(spark: SparkSession, folder: str) -> DataFrame:
    """The site table as the last batch left it."""
    return Snapshots(spark, folder).read(SITES)
