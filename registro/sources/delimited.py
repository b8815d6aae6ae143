"""The register's raw delimited text: headerless, ';'-separated, ISO-8859-1,
every field in double quotes with '""' for a quote.

Two readers share one parser (Spark's CSV parser in permissive mode):

* ``read_layout_files`` reads a folder of delivered files, as a monthly
  refresh does;
* ``parse_lines`` parses delivery lines that are already rows (file name,
  line number, bytes), keeping the file name and line number so a later
  delivery line can win over an earlier one.

Both give one row per physical line.  A bad number becomes NULL and the rest
of the row is kept, missing trailing fields are NULL, extra fields are
dropped, and a line broken inside a quoted field gives two rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from registro.schemas import layout_schema

ENCODING = "ISO-8859-1"

CSV_OPTIONS = {
    "sep": ";",
    "quote": '"',
    "escape": '"',
    "header": "false",
    "mode": "PERMISSIVE",
}


def _typed(lines: DataFrame, schema: StructType, keep: list[str]) -> DataFrame:
    ddl = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields)
    parsed = F.from_csv(decode_line(F.col("conteudo")), ddl, CSV_OPTIONS)
    return lines.select(*keep, parsed.alias("_row")).select(
        *keep, *[F.col("_row")[f.name].alias(f.name) for f in schema.fields]
    )


def read_delimited(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read headerless register text with a fixed positional schema.

    Only a line feed ends a line: a blank line is a row of NULLs and a carriage
    return stays in its field.  Large files are still split between tasks."""
    lines = spark.read.option("lineSep", "\n").text(folder)
    return _typed(lines.select(F.col("value").cast("binary").alias("conteudo")), schema, [])


def read_layout_files(spark: SparkSession, folder: str, layout: str) -> DataFrame:
    """Read every file of one layout folder with the layout's fixed schema."""
    return read_delimited(spark, folder, layout_schema(layout))


def layout_of(arquivo: Column) -> Column:
    """Layout of a delivered file: the folder before the first '/'."""
    return F.substring_index(arquivo, "/", 1)


def decode_line(conteudo: Column) -> Column:
    return F.decode(conteudo, ENCODING)


def parse_lines(lines: DataFrame, layout: str, keep: list[str] | None = None) -> DataFrame:
    """Parse delivery lines ``(arquivo, linha, conteudo)`` of one layout.

    Returns ``keep`` columns (default ``arquivo, linha``) followed by the
    layout's typed columns.  Only lines whose file lies in the layout's folder
    are parsed.
    """
    keep = ["arquivo", "linha"] if keep is None else keep
    return _typed(lines.where(F.col("arquivo").startswith(f"{layout}/")), layout_schema(layout), keep)
