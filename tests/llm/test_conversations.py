import hashlib
import heapq
import random

import pytest

from registro.llm.conversation_repair import costs_before, edits_of_run, repair_conversations, report_repairs

SCHEMA = "conv_id long, turn long, role string, text string, audit string"
SPACE = " \t\n\x0b\x0c\r"


def cheapest_repair(turns):
    """A search over all edits, cheapest first, then by their letters."""
    seen, faults = set(), []
    for _, role, text in turns:
        said = text.strip(SPACE)
        faults.append("blank" if not said else "duplicate" if (role, text) in seen else "" if said[-1] in ".!?" else "truncated")
        seen.add((role, text))
    waiting, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, i, last, kept = heapq.heappop(waiting)
        if (i, last) in done:
            continue
        done.add((i, last))
        if i == len(turns) and last in ("", "a"):
            break
        role = "assistant" if last == "u" else "user"
        heapq.heappush(waiting, (cost + 5, audit + "I", i, role[0], (*kept, f"{role}:")))
        if i < len(turns):
            _, given, text = turns[i]
            heapq.heappush(waiting, (cost + 2, audit + "D", i + 1, last, kept))
            if faults[i] in ("", "truncated"):
                more = 5 * (faults[i] == "truncated")
                heapq.heappush(waiting, (cost + more + 1, audit + "R", i + 1, role[0], (*kept, f"{role}:{text}")))
                if given and last + given[0] in ("s", "u", "su", "ua", "au"):
                    heapq.heappush(waiting, (cost + more, audit + "K", i + 1, given[0], (*kept, f"{given}:{text}")))
    known = {turn for turn, *_ in turns if turn is not None}
    initials = [role[:1] for _, role, _ in turns]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    gaps = max(known) - min(known) + 1 - len(known) if known else 0
    counts = (faults.count(x) for x in ("blank", "duplicate", "truncated"))
    return gaps, *counts, illegal, cost, audit, hashlib.sha256("\n".join(kept).encode()).hexdigest()


def made_up_turns(seed=2, n=150):
    """Invented chat turns in every order of roles, with blank, repeated and cut-off ones."""
    rng = random.Random(seed)
    texts = ["Hello.", "How are you?", "and then", "Fine!  ", "", " \n", "...", "é!", None, "x" * 3000 + "."]
    rows = []
    for conversation in range(n):
        for turn in range(rng.choice([1, 2, 5, 9, 40])):
            role = rng.choice(["user", "assistant", "user", "assistant", "system", "tool", "", None])
            rows.append((conversation, rng.choice([turn, turn, turn, turn // 2, None]), role, rng.choice(texts) if rng.random() < 0.4 else f"Text {rng.random()}.", "clash"))
    rows += [(n, i, "user", f"Question {i}?", None) for i in range(300)]
    rows += [(None, 1, "user", "Hi.", None), (None, 2, "assistant", "Hi!", None)]
    return rows


@pytest.mark.parametrize("batch", [10_000, 7])
def test_as_by_searching_all_edits(spark, batch):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    rows = made_up_turns()
    conversations = {}
    for conversation, turn, role, text, _ in rows:
        conversations.setdefault(conversation, []).append((turn, " " if role is None else role, " " if text is None else text))
    for turns in conversations.values():
        turns.sort(key=lambda x: (x[0] is not None, x[0] or 0, x[1].encode(), x[2].encode()))
    edits = repair_conversations(spark.createDataFrame(rows, SCHEMA))
    found = {row[0]: tuple(row)[1:] for row in report_repairs(edits).collect()}
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert found == {conversation: cheapest_repair(turns) for conversation, turns in conversations.items()}


def test_edits_name_what_they_change(spark):
    rows = [(7, 1, "system", "Be kind.", ""), (7, 2, "user", "Hi.", ""), (7, 3, "user", "Hello.", ""), (7, 5, "user", "Bye.", "")]
    edits = repair_conversations(spark.createDataFrame(rows, SCHEMA)).select("turn", "fault", "edit", "role", "text").collect()
    assert [tuple(x) for x in edits] == [
        (1, None, "K", "system", "Be kind."), (2, None, "D", None, "Hi."), (3, None, "K", "user", "Hello."), (5, None, "R", "assistant", "Bye."),
    ]
    assert report_repairs(repair_conversations(spark.createDataFrame([], SCHEMA))).count() == 0


def test_long_runs_take_few_steps():
    """A run of equal turns costs the same whether it is crossed at once or turn by turn."""
    rest = one_by_one = (0, 10, 5, 0)
    for _ in range(1000):
        one_by_one = costs_before("u!", 1, one_by_one)
    assert costs_before("u!", 1000, rest) == one_by_one
    edits, state = edits_of_run("u", 4, rest, 0)
    assert (edits, state) == (["K", "R", "K", "R"], 3)
