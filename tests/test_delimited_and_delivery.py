import os

from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from registro.operators import delivery as D
from registro.schemas import KEY
from registro.sources.delimited import parse_lines, read_delimited
from tests.test_plans import plan_of

# Raw lines made up for the test: accents, quoted separators and quotes,
# bad numbers, short and long rows, a backslash, a line broken inside quotes.
READER_LINES = [
    '"001";"Ação; ""x""";"007"',
    '"2";"";""',
    '"3";"ok";"1-2"',
    '"4";"short"',
    '"5";"long";"1";"extra"',
    '"6";"back\\";"00000000"',
    '"7";"two',
    'lines";"9"',
    '"8";" pad ";" 5"',
    '"x";"badkey";"4"',
    "",
    '"9";"a\rb";"1"',
]
READER_ROWS = [
    (1, 'Ação; "x"', 7), (2, None, None), (3, "ok", None), (4, "short", None), (5, "long", 1),
    (6, "back\\", 0), (7, "two", None), (None, "9", None), (8, " pad ", None), (None, "badkey", 4),
    (None, None, None), (9, "a\rb", 1),
]


def test_reader_byte_cases(spark, tmp_path):
    folder = tmp_path / "raw"
    folder.mkdir()
    with open(folder / "f.csv", "wb") as fh:
        for line in READER_LINES:
            fh.write(line.encode("iso-8859-1") + b"\n")
    rows = [tuple(r) for r in read_delimited(spark, str(folder), StructType.fromDDL("a BIGINT, b STRING, c BIGINT")).collect()]
    assert sorted(rows, key=str) == sorted(READER_ROWS, key=str)


def _lines(spark, layout, texts):
    rows = [(f"{layout}/F{i % 2}", i + 1, t.encode("iso-8859-1")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "arquivo string, linha bigint, conteudo binary")


def test_parse_lines_equals_file_reader(spark, tmp_path, medium):
    lines = spark.read.parquet(os.path.join(medium, "remessa_linha.parquet"))
    from registro.sources.delimited import read_layout_files

    folder = tmp_path / "empresa"
    folder.mkdir()
    rows = lines.where(F.col("arquivo").startswith("empresa/")).orderBy("arquivo", "linha").collect()
    with open(folder / "EMPRESA.CSV", "wb") as fh:
        for r in rows:
            fh.write(bytes(r.conteudo) + b"\n")
    from_files = read_layout_files(spark, str(folder), "empresa")
    from_lines = parse_lines(lines, "empresa").drop("arquivo", "linha")
    assert from_files.exceptAll(from_lines).count() == 0 and from_lines.exceptAll(from_files).count() == 0


def test_malformed_line_reasons(spark):
    texts = [
        '"1";"Nome";"2062";"49";"1,00";"1";""',  # clean
        '"2";"Nome";"2062";"49";"1,00";"1"',  # one field missing
        '"3";"Nome";"20-62";"49";"1,00";"1";""',  # bad number
        '"4";"No"me";"2062";"49";"1,00";"1";""',  # quote inside a field
        '"5";"Nome;"2062"',  # quote left open
        '"6";"Nome";"";"49";"";"";""',  # empty integer fields are fine
        '"+7";"Nome";"2062";"49";"1,00";"1";""',  # a sign is not a plain digit
    ]
    got = {r.linha: r.motivo for r in D.malformed_lines(_lines(spark, "empresa", texts)).collect()}
    assert got == {2: "campos", 3: "numero", 4: "aspas", 5: "aspas", 7: "numero"}


def test_winning_rows_and_upsert_against_brute_force(spark):
    texts = [
        '"10";"0001";"11";"1";"A";"02";"20210901"',
        '"10";"0001";"11";"1";"B";"08";"20210902"',
        '"";"0001";"11";"1";"NOKEY";"08";"20210902"',
        '"20";"0001";"22";"1";"C";"08";"20210903"',
        '"10";"0001";"11";"1";"D";"04";"20210801"',
    ]
    lines = _lines(spark, "estabelecimento", texts)
    winners = {tuple(r[k] for k in KEY): r for r in D.winning_rows(lines, "estabelecimento").collect()}
    parsed = parse_lines(lines, "estabelecimento").collect()
    brute = {}
    for r in parsed:
        key = tuple(r[k] for k in KEY)
        if None in key:
            continue
        if key not in brute or (r.arquivo, r.linha) > (brute[key].arquivo, brute[key].linha):
            brute[key] = r
    assert {k: v.nome_fantasia for k, v in winners.items()} == {k: v.nome_fantasia for k, v in brute.items()}
    assert D.incomplete_key_rows(lines, "estabelecimento").count() == 1

    stored = parse_lines(_lines(spark, "estabelecimento", [
        '"10";"0001";"11";"1";"OLD";"02";"20200101"',
        '"10";"0001";"11";"1";"OLD2";"02";"20200101"',
        '"30";"0001";"33";"1";"KEEP";"02";"20200101"',
        '"30";"0001";"33";"1";"KEEP";"02";"20200101"',
    ]), "estabelecimento").drop("arquivo", "linha")
    merged = D.upsert(stored, D.winning_rows(lines, "estabelecimento"), KEY)
    names = sorted(r.nome_fantasia for r in merged.collect())
    assert names == sorted([brute[(10, 1, 11)].nome_fantasia, "C", "KEEP", "KEEP"])


def test_status_history_incremental_equals_full(spark):
    stored = parse_lines(_lines(spark, "estabelecimento", [
        '"10";"0001";"11";"1";"A";"02";"20200101"',
        '"10";"0001";"11";"1";"A";"04";"20200601"',
        '"30";"0001";"33";"1";"B";"02";""',
        '"30";"0001";"33";"1";"B";"02";"20190101"',
    ]), "estabelecimento")
    delivered = D.winning_rows(_lines(spark, "estabelecimento", [
        '"10";"0001";"11";"1";"A";"08";"20210905"',
        '"40";"0001";"44";"1";"N";"02";"20210910"',
    ]), "estabelecimento")
    history = D.version_history(D.status_versions(stored))
    incremental = D.apply_to_history(history, delivered)
    full = D.version_history(D.status_versions(stored.select(*KEY, "situacao_cadastral", "dt_situacao_cadastral").unionByName(
        delivered.select(*KEY, "situacao_cadastral", "dt_situacao_cadastral"))))
    assert sorted(map(tuple, incremental.collect()), key=str) == sorted(map(tuple, full.collect()), key=str)
    rows = {(r.cnpj_basico, r.valido_de): r for r in incremental.collect()}
    assert rows[(10, 20200601)].valido_ate == 20210905 and not rows[(10, 20200601)].atual
    assert rows[(10, 20210905)].atual and rows[(10, 20210905)].situacao_cadastral == 8
    assert rows[(30, None)].valido_ate == 20190101


def test_delivered_sites_alone_are_shuffled_for_the_history(spark, tmp_path):
    site = "cnpj_basico long, cnpj_ordem long, cnpj_dv long, situacao_cadastral int, dt_situacao_cadastral long"
    # Repeated versions, a site without a full KEY and one that isn't delivered.
    stored = [(1, 1, 1, 2, 20200101), (1, 1, 1, 2, 20200101), (None, 1, 1, 2, None), (2, 1, 1, None, 20200101)]
    D.version_history(D.status_versions(spark.createDataFrame(stored, site))).write.parquet(str(tmp_path / "history"))
    history = spark.read.parquet(str(tmp_path / "history"))
    delivered = spark.createDataFrame([(1, 1, 1, 8, 20210101), (3, 1, 1, 2, None)], site)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    found = D.apply_to_history(history, delivered)
    plan = plan_of(found)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "SortMergeJoin" not in plan and plan.count("BroadcastHashJoin") >= 2
    assert sorted(map(tuple, found.collect()), key=str) == sorted([
        (1, 1, 1, 2, 20200101, 20210101, False), (1, 1, 1, 8, 20210101, None, True), (3, 1, 1, 2, None, None, True),
        (None, 1, 1, 2, None, None, True), (2, 1, 1, None, 20200101, None, True),
    ], key=str)


def test_published_rows_are_counted_while_they_are_written(spark, tmp_path, monkeypatch):
    from registro.plans.refresh import STAGE_DATABASE, Warehouse

    wh = Warehouse(spark, str(tmp_path), in_catalog=False)
    rows = {"some": spark.range(1000).repartition(7), "none": spark.range(0), "left": spark.range(9).where("id > 10")}

    def read_again(self):
        raise AssertionError("a published table is read again")

    with monkeypatch.context() as patch:
        patch.setattr(type(rows["some"]), "count", read_again)
        for name, df in rows.items():
            wh.publish(df, STAGE_DATABASE, name, "x")
    assert {name: wh.manifest(STAGE_DATABASE, name)["rows"] for name in rows} == {"some": 1000, "none": 0, "left": 0}
    assert wh.read(STAGE_DATABASE, "some").count() == 1000


def test_quarantine_job_splits_every_line_once(spark, medium, tmp_path):
    from registro.plans import delivery_jobs
    from registro.plans.refresh import STAGE_DATABASE, Warehouse

    lines = spark.read.parquet(os.path.join(medium, "remessa_linha.parquet"))
    bad = delivery_jobs.quarantine_malformed_lines(spark, medium, warehouse=str(tmp_path))
    expected = D.malformed_lines(lines)
    assert bad.exceptAll(expected).count() == 0 and expected.exceptAll(bad).count() == 0
    wh = Warehouse(spark, str(tmp_path))
    bad_keys = bad.select(*D.ORIGIN)
    for layout in ["empresa", "estabelecimento", "cnae"]:
        good = lines.where(F.col("arquivo").startswith(f"{layout}/")).join(bad_keys, D.ORIGIN, "left_anti")
        assert wh.read(f"{STAGE_DATABASE}_limpo", layout).count() == good.count()


def test_long_fields_and_line_ends_inside_a_line(spark):
    from registro.operators.delivery import classify_lines

    # Made-up lines of a lookup layout: code and description.
    lines = [b'"1";"' + b"a" * 20_000 + b'"', b'"1";"' + b'""' * 5_000 + b'"', b'"1";"b"\r', b'"5x\x85";"b"', b'"5\n";"b"', b'"1";"b"']
    df = spark.createDataFrame([("pais/a", i, bytearray(x)) for i, x in enumerate(lines)], "arquivo string, linha long, conteudo binary")
    found = {x.linha: x.motivo for x in classify_lines(df).collect()}
    assert found == {0: None, 1: None, 2: "aspas", 3: "numero", 4: "numero", 5: None}
