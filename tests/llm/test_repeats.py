import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from registro.llm import arrays, shared
from registro.llm.suffix_dedup import _coded, _decoded, merge_runs, remove_repeated_strings
from registro.llm.window_dedup import remove_repeated_windows
from tests.llm.texts import SCHEMA, by_id, made_up_rows


def covered_by_earlier(items: dict, width: int) -> dict:
    """For each document, which of its items lie in a window that an earlier one has."""
    first = {}
    for doc in sorted(items):
        for i in range(len(items[doc]) - width + 1):
            first.setdefault(tuple(items[doc][i : i + width]), doc)
    out = {}
    for doc, found in items.items():
        out[doc] = [False] * len(found)
        for i in range(len(found) - width + 1):
            if first[tuple(found[i : i + width])] < doc:
                out[doc][i : i + width] = [True] * width
    return out


@pytest.fixture(scope="module")
def rows():
    return made_up_rows()


def test_strings_are_removed_as_by_comparing_all_windows(spark, rows):
    found = by_id(remove_repeated_strings(spark.createDataFrame(rows, SCHEMA)), "n_bytes", "n_removed", "kept_bytes", "removed_spans", "n_words")
    texts = {row[0]: (row[1] or "").encode() for row in rows}
    for doc, gone in covered_by_earlier(texts, 50).items():
        n_bytes, n_removed, kept, spans, clash = found[doc]
        assert (n_bytes, n_removed, clash) == (len(texts[doc]), sum(gone), "clash")
        assert bytes(kept) == bytes(x for x, out in zip(texts[doc], gone) if not out)
        assert [(x["start"], x["end"]) for x in spans] == [m.span() for m in re.finditer("1+", "".join(str(int(x)) for x in gone))]


def test_words_are_removed_as_by_comparing_all_windows(spark, rows):
    found = by_id(remove_repeated_windows(spark.createDataFrame(rows, SCHEMA)), "n_words", "n_removed", "kept_text")
    words = {row[0]: re.findall(r"[^\x20\x09-\x0D]+", row[1] or "") for row in rows}
    for doc, gone in covered_by_earlier(words, 13).items():
        assert found[doc] == (len(gone), sum(gone), " ".join(x for x, out in zip(words[doc], gone) if not out))


def test_cut_characters_can_be_left_out(spark):
    # The second text begins within the first one's last character, in bytes.
    shared = "a" * 60
    df = spark.createDataFrame([(1, shared + "é"), (2, shared + "è"), (None, shared)], "doc_id long, text string")
    found = by_id(remove_repeated_strings(df), "kept_bytes")
    assert bytes(found[2][0]) == b"\xa8" and bytes(found[None][0]).decode() == shared
    assert by_id(remove_repeated_strings(df, whole_characters=True), "kept_bytes")[2][0] == b""


def test_empty_table_and_repeated_rows(spark):
    for remove in (remove_repeated_strings, remove_repeated_windows):
        assert remove(spark.createDataFrame([], "doc_id long, text string")).count() == 0
        # Rows with the same doc_id don't remove each other's passages.
        twice = spark.createDataFrame([(1, "a b " * 40), (1, "a b " * 40)], "doc_id long, text string")
        assert [x["n_removed"] for x in remove(twice).collect()] == [0, 0]


def test_merged_runs_are_sorted_and_know_common_prefixes():
    runs = [[b"", b"a", b"abc", b"abd"], [b"ab", b"abc", b"abc"], [], [b"b"], [b"abca", b"c"]]
    coded = []
    for run in runs:
        places = [(i, 0, 0) for i in range(len(run))]
        common, rest = _coded(list(zip(run, places)))
        columns = dict(zip(("docs", "contents", "starts"), map(list, zip(*places)))) if run else {"docs": [], "contents": [], "starts": []}
        coded.append(_decoded({"common": common, "rest": rest, "lengths": [len(x) for x in run], **columns}))
    merged = list(merge_runs(coded))
    assert [x for _, x, _ in merged] == sorted(x for run in runs for x in run)
    for (_, before, _), (common, after, _) in zip(merged, merged[1:]):
        same = next((i for i, (x, y) in enumerate(zip(before, after)) if x != y), min(len(before), len(after)))
        assert common == same


def test_packing_postings_takes_little_memory():
    rng = np.random.default_rng(3)
    postings = rng.integers(-(1 << 62), 1 << 62, shared.PACK), np.arange(shared.PACK) // 100, np.zeros(shared.PACK, np.int64)
    # What the first call imports doesn't count.
    shared._pack(tuple(x[:100] for x in postings), 24)
    tracemalloc.start()
    packed = shared._pack(postings, 24)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert packed.num_rows == 24 and peak < 40 << 20


def test_steps_get_small_parts_of_large_batches():
    texts = [f"{i} " * 400 for i in range(5_000)] + ["long " * 500_000, None]
    batch = pa.record_batch({"doc_id": range(len(texts)), "text": texts})
    sizes = []

    def step(batches):
        for part in batches:
            sizes.append((part.num_rows, part.nbytes))
            yield part

    parts = list(arrays.frugal(step)([batch]))
    assert pa.Table.from_batches(parts).to_pydict() == batch.to_pydict()
    assert all(rows == 1 or size < 4 << 20 for rows, size in sizes)
