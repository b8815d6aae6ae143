"""Broken delivery records, misspelt names and state extracts against plain loops."""

import csv
import io
import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from registro.operators.name_match import match_names
from registro.operators.recovery import recovered_sites
from registro.plans import delivery_jobs
from registro.schemas import LAYOUTS
from registro.sources.delimited import read_layout_files
from registro.sources.register import Register

FIELDS = LAYOUTS["estabelecimento"].names


def site_line(root="1", branch="1", digits="36", name="LOJA", address="RUA A") -> str:
    """A delivered line of a made-up site."""
    values = dict.fromkeys(FIELDS, "") | {
        "cnpj_basico": root, "cnpj_ordem": branch, "cnpj_dv": digits, "nome_fantasia": name, "logradouro": address
    }
    return ";".join(f'"{values[x]}"' for x in FIELDS)


# Deliberately damaged lines, made up for the test.
BROKEN = [
    site_line(),
    *site_line(name="DUAS\nLINHAS").split("\n"),
    site_line(digits="3X", root="11222333", branch="1"),
    *site_line(name='A ""B""\n\n', address='\n""').split("\n"),
    *(site_line(name="SHORT\nONE") + ';"more"').split("\n"),
    site_line(digits="", root="123456789"),
    site_line(digits="", root=""),
    'mixed "text"' + site_line(digits=""),
    *site_line(digits="??", root="11222333", branch="2", name="X\nY").split("\n"),
    '"1";"2";"stray',
    site_line(),
    site_line(digits=""),
]


@pytest.mark.parametrize("block", [1, 3, 100_000])
def test_broken_records_are_put_together(spark, block):
    rows = [("estabelecimento/a", i, x.encode("latin-1")) for i, x in enumerate(BROKEN, 1)]
    rows += [("estabelecimento/b", 7, site_line(digits="").encode()), ("empresa/a", 1, b'"1";"X\n')]
    found = recovered_sites(spark.createDataFrame(rows, "arquivo string, linha long, conteudo binary"), block).collect()
    short = {(x.arquivo[-1], x.linha): (x.linhas, x.dv_calculado, x.cnpj_basico, x.cnpj_dv, x.nome_fantasia, x.logradouro) for x in found}
    assert short == {
        ("a", 2): (2, False, 1, 36, "DUAS\nLINHAS", "RUA A"),
        ("a", 4): (1, True, 11222333, 81, "LOJA", "RUA A"),
        ("a", 5): (4, False, 1, 36, 'A "B"\n\n', '\n"'),
        ("a", 14): (2, True, 11222333, 62, "X\nY", "RUA A"),
        ("b", 7): (1, True, 1, 36, "LOJA", "RUA A"),
    }


def records_of(lines) -> dict:
    """(first line, lines, fields) of each record that ends, by a loop."""
    found, held = {}, []
    for row in sorted(lines, key=lambda x: x.linha):
        held.append(row)
        text = "\n".join(x.conteudo.decode("latin-1") for x in held)
        if text.count('"') % 2 == 0:
            found[held[0].linha] = (len(held), next(csv.reader(io.StringIO(text), delimiter=";"), []))
            held = []
    return found


def test_recovered_sites_of_the_deliveries(spark, small, tmp_path):
    found = delivery_jobs.recover_damaged_sites(spark, small, str(tmp_path)).collect()
    assert found
    for number, delivery in enumerate(("remessa_linha", "remessa_seguinte"), 1):
        files = {}
        for row in Register(spark, small).table(delivery).where("arquivo like 'estabelecimento/%'").collect():
            files.setdefault(row.arquivo, []).append(row)
        records = {(name, at): x for name, lines in files.items() for at, x in records_of(lines).items()}
        mine = {(x.arquivo, x.linha): x for x in found if x.remessa == number}
        for place, x in mine.items():
            lines, fields = records[place]
            assert lines == x.linhas and (lines > 1 or x.dv_calculado)
            assert len(fields) == 30 and (x.nome_fantasia or "") == fields[4]
        plain = {p for p, (n, fields) in records.items() if n > 1 and len(fields) == 30 and all(v.isdigit() for v in fields[:3])}
        assert plain <= set(mine)


def one_edit_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[same + (len(a) == len(b)) :] == b[same + 1 :] and len(b) - len(a) <= 1


@pytest.mark.parametrize("broadcast_forms", [0, 1_000_000])
def test_names_match_with_one_edit(spark, broadcast_forms):
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("ab ") for _ in range(rng.randint(3, 7))).strip()
    companies = [(i, " ".join(word().split()) or None) for i in range(300)] + [(900, None), (901, "ABA")]
    entries = [("f", i, " ".join(word().split())) for i in range(80)] + [("g", 1, None), ("g", 2, "zzzzzz")]
    found = match_names(
        spark.createDataFrame(entries, "arquivo string, linha long, nome string"),
        spark.createDataFrame(companies, "cnpj_basico long, razao_social string"), ["arquivo", "linha"], broadcast_forms,
    ).collect()
    expected = []
    for *place, name in entries:
        near = [(int(name != x.lower()), root) for root, x in companies if name and x and (name == x.lower() or one_edit_apart(name, x.lower()))]
        expected.append((*place, name, len(near), *min(near, default=(None, None))))
    assert Counter(map(tuple, found)) == Counter(expected)


def test_the_forms_of_a_long_list_are_not_broadcast(spark):
    entries = spark.createDataFrame([("f", 1, "padaria ana")], "arquivo string, linha long, nome string")
    companies = spark.createDataFrame([(7, "PADARIA ANNA")], "cnpj_basico long, razao_social string")
    found = match_names(entries, companies, ["arquivo", "linha"], broadcast_forms=0)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin [_form" in plan and "BroadcastHashJoin [_form" not in plan
    assert found.first()[3:] == (1, 1, 7)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_state_extracts_hold_what_a_state_needs(spark, data_dir, folder, tmp_path):
    root, out = os.path.join(data_dir, folder), str(tmp_path / "out")
    counts = {(x.uf, x.tabela): x.linhas for x in delivery_jobs.state_extracts(spark, root, out).collect()}
    stage = {name: table.collect() for name, table in Register(spark, root).stage().items()}
    states = {x.uf for x in stage["estabelecimento"]} - {None}
    assert len(counts) == 7 * len(states)
    for uf in states:
        sites = [x for x in stage["estabelecimento"] if x.uf == uf]
        roots = {x.cnpj_basico for x in sites}
        companies = [x for x in stage["empresa"] if x.cnpj_basico in roots]
        listed = {t.strip() for x in sites for t in (x.cnae_fiscal_secundaria or "").split(",")}
        codes = {int(t) for t in listed if t.isascii() and t.isdigit()} | {x.cnae_fiscal_principal for x in sites}
        of = lambda name, wanted: sum(x.codigo in wanted for x in stage[name])
        assert {name: counts[uf, name] for name in LAYOUTS} == {
            "empresa": len(companies), "estabelecimento": len(sites),
            "simples_mei": sum(x.cnpj_basico in roots for x in stage["simples_mei"]),
            "cnae": of("cnae", codes), "municipio": of("municipio", {x.municipio for x in sites}),
            "natureza_juridica": of("natureza_juridica", {x.natureza_juridica for x in companies}), "pais": of("pais", {x.pais for x in sites}),
        }
    uf = max(states, key=lambda x: counts[x, "estabelecimento"])
    held = lambda text: F.when(F.length(F.regexp_replace(text, r"[^\x{00}-\x{FF}]|[\r\n]", "")) == F.length(text), text)
    texts = [x.name for x in LAYOUTS["estabelecimento"] if x.dataType.simpleString() == "string"]
    tidy = lambda df: Counter(map(tuple, df.withColumns({x: F.nullif(held(F.col(x)), F.lit("")) for x in texts}).drop(*texts[1:3]).collect()))
    read = read_layout_files(spark, f"{out}/uf={uf}/tabela=estabelecimento", "estabelecimento")
    assert tidy(read) == tidy(Register(spark, root).estabelecimento.where(F.col("uf") == uf))
