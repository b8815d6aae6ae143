"""Applying a monthly delivery to the stored register.

A delivery arrives as raw lines ``(arquivo, linha, conteudo)``.  Lines are
parsed by layout (the folder of ``arquivo``), rows whose key is incomplete are
set aside, and when a key is delivered more than once the line with the
greatest (arquivo, linha) wins.  Winners replace every stored row of their key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from registro.functions.money import parse_money
from registro.operators.skew import ROW, has_at_most, salted_join, with_row_position
from registro.schemas import KEY, LAYOUT_KEYS, LAYOUTS, integer_positions, layout_schema
from registro.sources.delimited import decode_line, layout_of, parse_lines

ORIGIN = ["arquivo", "linha"]


def _complete(keys: list[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def parsed_delivery(lines: DataFrame, layout: str) -> DataFrame:
    """Every line of a layout parsed, with its origin (arquivo, linha)."""
    return parse_lines(lines, layout)


def incomplete_key_rows(lines: DataFrame, layout: str) -> DataFrame:
    """Parsed rows of a layout whose key has a NULL part (to quarantine)."""
    return parsed_delivery(lines, layout).where(~_complete(LAYOUT_KEYS[layout]))


def latest_per_key(rows: DataFrame, layout: str) -> DataFrame:
    """Among parsed rows with their origin, keep per key the one with the
    greatest (arquivo, linha).

    Done as a max over a struct ordered by origin, which aggregates partially
    before the shuffle; a key delivered many times costs one row per partition.
    """
    keys = LAYOUT_KEYS[layout]
    columns = [f.name for f in layout_schema(layout).fields]
    rest = [c for c in columns if c not in keys]
    best = rows.groupBy(*keys).agg(F.max(F.struct(*ORIGIN, *rest)).alias("_w"))
    return best.select(*keys, *[F.col(f"_w.{c}").alias(c) for c in ORIGIN + rest]).select(*ORIGIN, *columns)


def winning_rows(lines: DataFrame, layout: str) -> DataFrame:
    """One row per delivered key (key complete): the line with the greatest
    (arquivo, linha)."""
    return latest_per_key(parsed_delivery(lines, layout).where(_complete(LAYOUT_KEYS[layout])), layout)


def by_delivered(stored: DataFrame, delivered: DataFrame, keys: list[str], how: str, broadcast_keys: int = 1_000_000) -> DataFrame:
    """Stored rows whose key was delivered (``how`` 'left_semi') or wasn't ('left_anti').

    The keys of an ordinary delivery are few and are broadcast, so the stored
    rows stay where they are.  Beyond ``broadcast_keys`` of them the join is
    salted on heavy keys and spread by row position, since one key may be
    stored as a great many copies."""
    delivered = delivered.select(*keys)
    if has_at_most(delivered, broadcast_keys):
        return stored.join(F.broadcast(delivered), keys, how).select(*stored.columns)
    return salted_join(with_row_position(stored), delivered, keys, [ROW], how=how).select(*stored.columns)


def upsert(stored: DataFrame, winners: DataFrame, keys: list[str], broadcast_keys: int = 1_000_000) -> DataFrame:
    """Stored rows whose key was not delivered (repeats kept) plus one
    delivered row per key, in the stored layout."""
    kept = by_delivered(stored, winners, keys, "left_anti", broadcast_keys)
    return kept.unionByName(winners.select(*stored.columns))


def delivery_status_transitions(sites: DataFrame, lines: DataFrame) -> DataFrame:
    delivered = winning_rows(lines, "estabelecimento").select(*KEY, F.col("situacao_cadastral").alias("para"))
    stored = sites.select(*KEY, F.col("situacao_cadastral").alias("de")).distinct()
    pairs = delivered.join(stored, KEY, "left").select(*KEY, "de", "para").distinct()
    return pairs.groupBy("de", "para").agg(F.count(F.lit(1)).alias("sites"))


def delivery_capital_changes(empresa: DataFrame, lines: DataFrame) -> DataFrame:
    delivered = winning_rows(lines, "empresa").select(
        "cnpj_basico", parse_money(F.col("capital_social")).alias("depois")
    )
    stored = empresa.select("cnpj_basico", parse_money(F.col("capital_social")).alias("antes"))
    return (
        stored.join(delivered, "cnpj_basico")
        .where(~F.col("antes").eqNullSafe(F.col("depois")))
        .select("cnpj_basico", "antes", "depois")
    )


def status_versions(rows: DataFrame) -> DataFrame:
    """Distinct (KEY, situacao_cadastral, dt_situacao_cadastral) versions."""
    return rows.select(*KEY, "situacao_cadastral", "dt_situacao_cadastral").distinct()


def version_history(versions: DataFrame) -> DataFrame:
    """Order each KEY's versions by (date, status), NULLs first, and give each
    its validity interval; the window holds one site's few versions."""
    order = Window.partitionBy(*KEY).orderBy(
        F.col("dt_situacao_cadastral").asc_nulls_first(), F.col("situacao_cadastral").asc_nulls_first()
    )
    nxt = F.lead("dt_situacao_cadastral").over(order)
    is_last = F.lead(F.lit(1)).over(order).isNull()
    return versions.select(
        *KEY,
        "situacao_cadastral",
        F.col("dt_situacao_cadastral").alias("valido_de"),
        nxt.alias("valido_ate"),
        (nxt.isNull() & is_last).alias("atual"),
    )


def apply_to_history(history: DataFrame, delivered: DataFrame) -> DataFrame:
    """Add a delivery's versions to a history table.

    Sites the delivery does not touch keep their rows as they are.  For the
    touched sites, the new versions are appended and the intervals are
    recomputed, which closes the version that was current before.
    """
    untouched = by_delivered(history, delivered, KEY, "left_anti")
    old_versions = by_delivered(history, delivered, KEY, "left_semi").select(
        *KEY, "situacao_cadastral", F.col("valido_de").alias("dt_situacao_cadastral")
    )
    versions = old_versions.unionByName(status_versions(delivered)).distinct()
    return untouched.unionByName(version_history(versions))


# A field is either quoted (with "" for a quote inside) or plain text without
# quotes or separators; a clean line is such fields joined by ';'.
# Possessive, so that a long field needs no stack; \A and \z are the ends of the text, not of a line.
FIELD = r'"[^"]*+(?:""[^"]*+)*+"|[^;"]*+'
CLEAN_LINE = rf"\A(?:{FIELD})(?:;(?:{FIELD}))*+\z"


def raw_fields(text: Column) -> Column:
    """The fields of a clean line, with their quotes."""
    return F.regexp_extract_all(F.concat(F.lit(";"), text), F.lit(rf";({FIELD})"), F.lit(1))


def classify_lines(lines: DataFrame) -> DataFrame:
    """Delivery lines with ``motivo``: NULL for a clean line, else the first
    reason that applies: 'aspas' for a quote left open or quoted and unquoted
    text in one field, 'campos' for a field count other than the layout's,
    'numero' for a non-empty integer field that is not plain digits.  Both
    halves of a line broken inside quotes are bad."""
    text = decode_line(F.col("conteudo"))
    layout = layout_of(F.col("arquivo"))
    field_counts = F.create_map(*[x for name, s in LAYOUTS.items() for x in (F.lit(name), F.lit(len(s.fields)))])
    int_positions = F.create_map(
        *[x for name in LAYOUTS for x in (F.lit(name), F.array(*[F.lit(i) for i in integer_positions(name)]))]
    )
    rows = lines.select("arquivo", "linha", "conteudo", text.alias("_t"), layout.alias("_layout"))
    values = F.transform(
        raw_fields(F.col("_t")),
        lambda f: F.when(
            f.startswith('"'), F.regexp_replace(F.regexp_extract(f, r'(?s)\A"(.*)"\z', 1), '""', '"')
        ).otherwise(f),
    )
    rows = rows.select("arquivo", "linha", "conteudo", "_t", "_layout", values.alias("_v"))
    bad_number = F.exists(
        F.coalesce(F.element_at(int_positions, F.col("_layout")), F.array().cast("array<int>")),
        lambda i: (F.length(F.element_at(F.col("_v"), i + 1)) > 0)
        & ~F.element_at(F.col("_v"), i + 1).rlike(r"\A[0-9]+\z"),
    )
    motivo = (
        F.when(~F.col("_t").rlike(CLEAN_LINE), F.lit("aspas"))
        .when(F.size("_v") != F.element_at(field_counts, F.col("_layout")), F.lit("campos"))
        .when(bad_number, F.lit("numero"))
    )
    return rows.select("arquivo", "linha", "conteudo", motivo.alias("motivo"))


def malformed_lines(lines: DataFrame) -> DataFrame:
    """The bad delivery lines, with their reason (see ``classify_lines``)."""
    return classify_lines(lines).where(F.col("motivo").isNotNull()).select("arquivo", "linha", "motivo")
