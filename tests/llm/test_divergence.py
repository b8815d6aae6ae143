import re
from collections import Counter

import pytest

from registro.llm import divergence
from registro.llm.divergence import source_divergence
from tests.llm.texts import made_up_rows

SCHEMA = "text string, lang string, source string, rank string, term long"
TERM = re.compile("[^\x00-\x40\x5b-\x60\x7b-\x7f]+")


def by_plain_counting(rows, least, most):
    groups, documents = {}, {}
    for text, lang, source, *_ in rows:
        terms = TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        groups.setdefault((lang or "", source or ""), Counter()).update(terms)
        documents.setdefault(lang or "", Counter()).update(set(terms))
    found = set()
    for lang, counts in documents.items():
        kept = [term for term, n in counts.items() if n >= least]

        def shares(counts):
            total = sum(counts[term] for term in kept) + 5 * len(kept)
            return {term: 1 + 1_000_000_000 * (counts[term] + 5) // total for term in kept}

        mine = {source: counts for (of, source), counts in groups.items() if of == lang}
        usual = shares(sum(mine.values(), Counter()))
        share = {source: shares(counts) for source, counts in mine.items()}
        for source in mine:
            apart = {x: sum(abs(share[source][t] - share[x][t]) for t in kept) for x in mine if x != source}
            more = {t: share[source][t] - usual[t] for t in kept if mine[source][t] and share[source][t] > usual[t]}
            for part, items, last in (("pair", apart, None), ("term", more, most)):
                ranked = sorted(items.items(), key=lambda x: (-x[1], x[0].encode()))[:last]
                found |= {(lang, source, part, item, value, rank) for rank, (item, value) in enumerate(ranked, 1)}
    return found


@pytest.mark.parametrize("sources, terms", [(64, 1 << 14), (2, 20)])
def test_as_by_plain_counting(spark, monkeypatch, sources, terms):
    monkeypatch.setattr(divergence, "SOURCES_IN_A_BLOCK", sources)
    monkeypatch.setattr(divergence, "TERMS_IN_A_SLICE", terms)
    monkeypatch.setattr(divergence, "HELD_TERMS", 500)
    places = [("en", "web"), ("en", "books"), ("en", "news"), ("en", None), ("pt", "web"), ("pt", ""), (None, "web"), ("en", "é"), ("en", "mail")]
    rows = [(text, *places[i % len(places)], "clash", i) for i, (_, text, *_) in enumerate(made_up_rows())]
    rows += [(None, "en", "silent", None, None), ("A_b-C1d", "xx", "rare", None, None), ("", "xx", "none", None, None)]
    found = source_divergence(spark.createDataFrame(rows, SCHEMA), documents=3, terms=10).collect()
    want = by_plain_counting(rows, 3, 10)
    assert {tuple(x) for x in found} == want and len(found) == len(want)


def test_no_documents(spark):
    assert source_divergence(spark.createDataFrame([], SCHEMA)).count() == 0
