"""Conversation repair against all possible edits. All messages are made up for the tests."""

import re
from itertools import product

import numpy as np
import pytest

from larder.llm.conversations import repair_conversations, repair_report

SCHEMA = "conv_id long, turn long, role string, text string, part string, place long"


def cheapest(messages: list[tuple[str, str]]) -> tuple[int, str, str]:
    """Cost, edits and role initials of the best repair, by trying everything."""
    choices = []
    for at, (role, text) in enumerate(messages):
        choices.append([(0, "", ""), *[(2 * n, "I" * n, "".join(r)) for n in (1, 2) for r in product("ua", repeat=n)]])
        own = [(3, "D", "")]
        if text.strip() and (role, text) not in messages[:at]:
            late = text.rstrip()[-1] not in ".!?"
            own += [(late, "K", role[:1] or "-"), (2 + late, "R", "u"), (2 + late, "R", "a")]
        choices.append(own)
    choices.append([(0, "", ""), *[(2 * n, "I" * n, "".join(r)) for n in (1, 2) for r in product("ua", repeat=n)]])
    found = []
    for way in product(*choices):
        roles = "".join(w[2] for w in way)
        if re.fullmatch("(s?(ua)+)?", roles):
            found.append((sum(w[0] for w in way), "".join(w[1] for w in way), roles))
    return min(found)


def test_repairs_match_trying_every_edit(spark):
    rng = np.random.default_rng(0)

    def pick(values):
        return values[rng.integers(0, len(values))]

    rows = [(conv, turn, pick(["user", "assistant", "system", "tool", ""]), pick(["Yes.", "No!", "cut", " ", "Why? "]), "p", 1)
            for conv in range(120) for turn in range(1 + conv % 3)]
    report = {r["conv_id"]: r for r in repair_report(spark.createDataFrame(rows, SCHEMA)).collect()}
    for conv in range(120):
        cost, edits, _ = cheapest([(r[2], r[3]) for r in rows if r[0] == conv])
        assert (report[conv]["cost"], report[conv]["audit"]) == (cost, edits)


@pytest.mark.parametrize("size", [1, 7])
def test_parts_change_no_result(spark, size):
    rng = np.random.default_rng(size)
    roles = ["user", "assistant", "assistant", "system"]
    rows = [(conv, turn, roles[rng.integers(0, 4)], f"{rng.integers(0, 90)}" + "." * int(rng.integers(0, 2)), "p", 1)
            for conv, n in ((1, 200), (2, 3), (3, 40)) for turn in range(n)]
    messages = spark.createDataFrame(rows, SCHEMA).repartition(5)
    whole, cut = (repair_conversations(messages, n).orderBy("conv_id", "place").drop("place").collect() for n in (1000, size))
    assert whole == cut


def test_odd_messages(spark):
    rows = [(1, 0, "user", "Hi.", None, 1), (1, 0, "user", "Hi.", None, 1), (1, None, None, None, None, 1), (1, 3, "assistant", "Yes.", None, 1),
            (2, 5, "user", " ", None, 1), (None, 1, "assistant", "é" * 100_000 + "!", None, 1)]
    messages = spark.createDataFrame(rows, SCHEMA)
    report = {r["conv_id"]: tuple(r)[1:8] for r in repair_report(messages).collect()}
    assert report[1] == (2, 1, 1, 0, 2, 6, "DKDK") and report[2] == (0, 1, 0, 0, 0, 3, "D")
    assert report[None] == (0, 0, 0, 0, 0, 2, "IK")
    assert repair_report(messages.limit(0)).count() == 0
