import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from registro.llm.bpe import codec, encode_and_decode
from registro.llm.packing import pack_documents, plan, reduce_counts
from registro.llm.token_counts import SEGMENT, TokenTree, keep_token_trees, recount_after_edits, segments, sums
from registro.llm.token_ids import TOKENIZER_FILE, encoder
from tests.llm.texts import SCHEMA, by_id, made_up_rows

PATH = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
TOKENIZER = Tokenizer.from_file(PATH)
DEFINITION = open(PATH, encoding="utf-8").read()
PARTS = st.sampled_from([" ", "  ", "\n", "\t", " the", "ing", "'re", "é", "中", "12", "...", "<|endoftext|>", "\x85", "　", "aaaa", "Zq"])


def ids_of(text) -> list[int]:
    return TOKENIZER.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=300, deadline=None)
@given(st.one_of(st.text(max_size=30), st.lists(PARTS, max_size=12).map("".join)))
def test_encoders_agree_with_the_tokenizer(text):
    for known in (codec(DEFINITION), encoder(DEFINITION)):
        assert np.frombuffer(known.encode(text), "<u4").tolist() == ids_of(text)
    assert codec(DEFINITION).decode(codec(DEFINITION).encode(text)) == TOKENIZER.decode(ids_of(text), skip_special_tokens=False)


def test_codec_over_a_table(spark):
    rows = made_up_rows(n=10)
    found = by_id(encode_and_decode(spark.createDataFrame(rows, SCHEMA)), "n_tokens", "token_ids", "decoded")
    for doc, text, *_ in rows:
        assert found[doc] == (len(ids_of(text)), np.array(ids_of(text), "<u4").tobytes(), text or "")


def count(text: str) -> int:
    return len(ids_of(text))


@settings(max_examples=100, deadline=None)
@given(st.lists(PARTS, max_size=400).map("".join), st.lists(st.tuples(st.integers(-2, 900), st.integers(0, 700), st.lists(PARTS, max_size=3).map("".join)), max_size=4))
def test_edited_trees_count_as_new_ones(text, edits):
    parts = segments(text)
    assert "".join(parts) == text
    tree = TokenTree(text, sums([*map(len, parts), 0]), sums([*map(count, parts), 0]))
    for start, length, inserted in edits:
        tree.replace(start, start + length, inserted, count)
        first = min(max(start, 0), len(text))
        text = text[:first] + inserted + text[max(first, start + length) :]
        assert "".join(tree.parts) == text
        assert tree.tokens[1] == count(text) and tree.chars[1] == len(text)
        assert all(len(x) <= 2 * SEGMENT or segments(x) == [x] for x in tree.parts)


def test_edits_stay_cheap_after_a_long_insertion():
    parts = segments("some words here " * 200)
    tree = TokenTree("".join(parts), sums([*map(len, parts), 0]), sums([*map(count, parts), 0]))
    tree.replace(1000, 1000, "other words " * 10_000, count)
    for place in (900, 50_000, 121_000):
        assert tree.replace(place, place + 1, "x", count) <= 4 * SEGMENT
    assert tree.tokens[1] == count("".join(tree.parts))


def test_edits_over_a_table(spark):
    text = "some words here " * 200
    rows = [(1, text, [(5, 10, "other "), (0, 0, "Title ")]), (2, None, [(0, 4, "new"), None]), (3, text, None), (4, "", [])]
    df = spark.createDataFrame(rows, "doc_id long, text string, edits array<struct<start:long,stop:long,inserted:string>>")
    found = by_id(recount_after_edits(keep_token_trees(df)), "edited_text", "n_tokens_before", "n_tokens", "n_encoded_chars")
    edited = "Title " + text[:5] + "other " + text[10:]
    assert found[1][:3] == (edited, count(text), count(edited)) and 0 < found[1][3] < len(text)
    assert found[2] == ("new", 0, count("new"), 3)
    assert found[3] == (text, count(text), count(text), 0) and found[4] == ("", 0, 0, 0)


def fewest(items: list[int], room: int) -> int:
    """The fewest sequences, by trying all ways."""
    best = len(items)

    def place(i: int, free: list[int]) -> None:
        nonlocal best
        if len(free) >= best:
            return
        if i == len(items):
            best = len(free)
            return
        for x in set(free):
            if x >= items[i]:
                rest = list(free)
                rest.remove(x)
                place(i + 1, [*rest, x - items[i]])
        place(i + 1, [*free, room - items[i]])

    items = sorted(items, reverse=True)
    place(0, [])
    return best


def test_reduction_never_costs_a_sequence():
    rng = random.Random(2)
    for _ in range(400):
        room = rng.choice([10, 20, 50])
        items = [rng.randint(1, room) for _ in range(rng.randint(0, 8))]
        done, rest = reduce_counts(Counter(items), room)
        assert sum(n for n, _ in done) + fewest(list(rest.elements()), room) == fewest(items, room)


def test_plan_places_every_piece_and_wastes_little():
    rng = random.Random(4)
    counts = Counter(min(2048, int(rng.lognormvariate(6.8, 1)) + 1) for _ in range(20_000))
    counts = Counter({x: n * 1_000_000 for x, n in counts.items()})
    placed, sequences = Counter(), 0
    for times, held in plan(counts):
        assert sum(length * n for length, n in held) <= 2048
        sequences += times
        for length, n in held:
            placed[length] += times * n
    assert placed == counts
    assert sequences < 1.01 * sum(x * n for x, n in counts.items()) / 2048


@pytest.mark.parametrize("rows", [made_up_rows(n=10) + [(3, "again", "", ""), (None, "no id", "", "")], []])
def test_packed_sequences_have_no_gaps(spark, rows):
    found = pack_documents(spark.createDataFrame(rows, SCHEMA), capacity=512).collect()
    expected = Counter()
    for doc, text, *_ in rows:
        ids, start = [*ids_of(text), 0], 0
        for piece, end in enumerate(range(len(ids) % 512 or 512, len(ids) + 1, 512)):
            expected[doc, piece, start, end - start, zlib.crc32(np.array(ids[start:end], "<u4").tobytes())] += 1
            start = end
    assert Counter(tuple(x)[:5] for x in found) == expected
    sequences = {}
    for x in found:
        sequences.setdefault(x.sequence_id, []).append((x.offset, x.length))
    for held in sequences.values():
        end = 0
        for offset, length in sorted(held):
            assert offset == end
            end += length
        assert end <= 512
