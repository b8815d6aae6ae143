import random
import re
from itertools import combinations

import numpy as np
from pyspark.sql import functions as F

from registro.llm import graph, similarity_join
from registro.llm.embedding_groups import similar_vectors
from registro.llm.graph import connected_components
from registro.llm.similarity_join import similar_documents
from tests.llm.texts import SCHEMA, by_id, made_up_rows


def components(ids, links) -> dict:
    label = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def test_similar_documents_as_by_comparing_all_pairs(spark):
    rows = made_up_rows()
    sets = {}
    for doc, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        sets[doc] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    links = [(a, b) for a, b in combinations(sets, 2) if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    label = components(sets, links)
    assert len(set(label.values())) < len(rows) - 10
    found = by_id(similar_documents(spark.createDataFrame(rows, SCHEMA)), "n_shingles", "component_id")
    assert found == {doc: (len(sets[doc]), label[doc]) for doc in sets}


def test_only_texts_with_a_likely_near_copy_are_saved_as_sets(spark, monkeypatch):
    # Made-up texts: all share a passage, but only two are near copies.
    saved, save = [], similarity_join._save_by_set
    monkeypatch.setattr(similarity_join, "_save_by_set", lambda wanted, *more: saved.extend(x.text for x in wanted.collect()) or save(wanted, *more))
    passage = " ".join(f"common{i}" for i in range(60))
    rows = [(i, f"{passage} " + " ".join(f"own{i}x{j}" for j in range(60))) for i in range(12)]
    rows.append((12, rows[3][1] + " more"))
    found = by_id(similar_documents(spark.createDataFrame(rows, "doc_id long, text string")), "component_id")
    assert found == {i: (3 if i == 12 else i,) for i in range(13)}
    assert set(saved) == {rows[3][1], rows[12][1]}


def test_signatures_never_rule_out_a_similar_pair():
    rng = np.random.default_rng(5)
    for size in (1, 9, 200, 5000):
        a, b = (np.unique(rng.integers(0, 1 << 63, size).astype(np.uint64)) for _ in "ab")
        b = np.unique(np.concatenate([a[: size - size // 10], b[: size // 10]]))
        bits = np.unpackbits((similarity_join._signature(a) ^ similarity_join._signature(b)).view(np.uint8)).sum()
        assert bits <= len(np.setxor1d(a, b))


def test_postings_are_dealt_out_by_key_once(spark, monkeypatch):
    rows = [(1, 10, 5, 0, 10), (1, 11, 5, 0, 11), (1, 12, 50, 0, 12), (2, 10, 5, 1, 10), (2, 13, 5, 1, 10)]
    waiting = spark.createDataFrame(rows, "key long, shingle_set long, n long, pos long, component long")
    plans, checkpoint = [], type(waiting).checkpoint

    def planned(df, *args):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return checkpoint(df, *args)

    monkeypatch.setattr(type(waiting), "checkpoint", planned)
    assert sorted(map(tuple, similarity_join._undecided(waiting, 80).collect())) == rows[:3]
    assert plans[0].count("Exchange") == 1


def test_no_documents(spark):
    assert similar_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    blank = spark.createDataFrame([(1, None), (2, ""), (None, "a")], "doc_id long, text string")
    assert by_id(similar_documents(blank), "n_shingles", "component_id") == {1: (0, 1), 2: (0, 2), None: (1, None)}


def test_components_over_many_tasks(spark, monkeypatch):
    # So few edges in a task that chains and stars need the distributed rounds.
    monkeypatch.setattr(graph, "EDGES_IN_A_TASK", 20)
    edges = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 150)] + [(7, 7), (200, 201), (201, 200)]
    found = dict(connected_components(spark.createDataFrame(edges, "a long, b long").repartition(5)).collect())
    ids = {x for edge in edges for x in edge}
    assert found == components(ids, edges)


def test_vectors_as_by_comparing_all_pairs(spark):
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((6, 32))
    vectors = [(centres[i % 6] + rng.standard_normal(32) * 0.15 * (i % 4)).tolist() for i in range(90)]
    vectors += [vectors[0], vectors[0], [2 * x for x in vectors[0]]]
    odd = [None, [], [0.0] * 32, [float("nan")] * 32, [float("inf")] * 32, [None] * 32, [1.0, 2.0]]
    rows = [(i, v, "x") for i, v in enumerate(vectors + odd)]
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1)[:, None]
    links = [(a, b) for a, b in combinations(range(len(unit)), 2) if unit[a] @ unit[b] >= 0.9]
    label = components(range(len(rows)), links)
    found = similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, n_links string"), recall=0.99999)
    for row in found.collect():
        n = sum(row.vec_id in link for link in links)
        assert (row.n_links, row.component_id, row.kept) == (n, label[row.vec_id], label[row.vec_id] == row.vec_id)
    assert found.count() == len(rows)
    assert similar_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_every_row_of_vectors_stays_whatever_its_id(spark):
    rows = [(None, [1.0, 0.0]), (2, [1.0, 0.0]), (2, None), (3, [0.0, 1.0]), (None, [-1.0, 0.0]), (None, None)]
    found = similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).select("vec_id", "n_links", "component_id").collect()
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, [(None, 1, 2), (2, 1, 2), (2, 0, 2), (3, 0, 3), (None, 0, None), (None, 0, None)]))
