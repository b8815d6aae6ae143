"""Made-up texts for the tests: copies, near copies, shared passages and odd rows."""

import random

SCHEMA = "doc_id long, text string, n_words string, kept string"


def made_up_rows(seed: int = 5, n: int = 60) -> list[tuple]:
    rng = random.Random(seed)
    words = ["".join(rng.choice("abcdeé中") for _ in range(rng.randint(1, 7))) for _ in range(400)]
    make = lambda k: " ".join(rng.choice(words) for _ in range(k))
    shared = make(40)
    texts = [make(rng.randint(1, 150)) for _ in range(n)]
    texts += [f"{make(9)} {shared}\n{make(20)}" for _ in range(6)]
    base = make(90).split()
    for _ in range(12):
        near = list(base)
        for _ in range(rng.randint(0, 2)):
            near[rng.randrange(len(near))] = "changed"
        texts.append(" ".join(near))
    texts += [texts[0]] * 5 + [texts[1].upper(), None, None, "", " \n\t ", "x", "one two", "x " * 300, "ab" * 200, make(4000)]
    rng.shuffle(texts)
    return [(i * 3, text, "clash", None) for i, text in enumerate(texts)]


def by_id(df, *columns) -> dict:
    rows = df.select("doc_id", *columns).collect()
    found = {row[0]: tuple(row)[1:] for row in rows}
    assert len(found) == len(rows)
    return found
