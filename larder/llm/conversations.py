"""Repair the order of roles in conversations with a generalised LR parser.

A conversation may start with a system message and then alternates between user and assistant:

    conversation -> nothing | exchanges | system exchanges
    exchanges    -> exchange | exchanges exchange
    exchange     -> user assistant

The parser reads damaged conversations by trying every edit: keep a message, give it another role,
delete it, or insert an empty one. The stacks of all attempts share their lower parts. Where two have
the same top, only the one with the lower cost stays, and of equal ones the one whose edits, written
as letters, come first.

A long conversation is cut into parts that are parsed at the same time, each from every top that the
part before may end with. Joining the results needs the costs and edits only, not the messages.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from itertools import batched

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.common import stored

PART_MESSAGES = 1000
COSTS = {"K": 0, "R": 2, "D": 3, "I": 2}  # keep, rerole, delete, insert
TRUNCATED = 1  # for a message that stays although its end is missing

START, SYSTEM, USER, ANSWERED, EXCHANGES = range(5)
SHIFT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (EXCHANGES, "u"): USER, (USER, "a"): ANSWERED}
ROLES = {"u": "user", "a": "assistant"}
# A stack is its top state and the stack below. What may follow depends on the top alone.
BOTTOM = (START, None)
STACKS = {START: BOTTOM, **{top: (top, BOTTOM) for top in (SYSTEM, USER, EXCHANGES)}}

# Costs, edits and stack of the best attempt for each top state.
Tops = dict[int, tuple[int, str, tuple]]


def shift(stack: tuple, initial: str) -> tuple | None:
    """The stack after a message with this initial of its role; None if it cannot follow."""
    state = SHIFT.get((stack[0], initial))
    if state != ANSWERED:
        return None if state is None else (state, stack)
    below = stack[1]  # user and assistant become an exchange, which joins those before
    return below if below[0] == EXCHANGES else (EXCHANGES, below)


def add(tops: Tops, cost: int, edits: str, stack: tuple | None) -> bool:
    """Merge an attempt into those with the same top; whether it is the best of them."""
    if stack is None or stack[0] in tops and tops[stack[0]][:2] <= (cost, edits):
        return False
    tops[stack[0]] = (cost, edits, stack)
    return True


def insert(tops: Tops) -> Tops:
    """All attempts, also after inserting any messages."""
    tops, todo = dict(tops), list(tops.values())
    while todo:
        cost, edits, stack = todo.pop()
        for initial in ROLES:
            after = shift(stack, initial)
            if add(tops, cost + COSTS["I"], edits + "I", after):
                todo.append(tops[after[0]])
    return tops


def read(tops: Tops, initial: str, fault: str | None) -> Tops:
    """The attempts after one more message."""
    after: Tops = {}
    for cost, edits, stack in insert(tops).values():
        add(after, cost + COSTS["D"], edits + "D", stack)
        if fault not in ("blank", "duplicate"):
            cost += TRUNCATED * (fault == "truncated")
            add(after, cost + COSTS["K"], edits + "K", shift(stack, initial))
            for role in ROLES:
                add(after, cost + COSTS["R"], edits + "R", shift(stack, role))
    return after


def by_rows(function: Callable[[Iterator[tuple]], Iterator[tuple]], taken: str, given: str, size: int = 200):
    """Make a function on rows one on frames, with ``size`` rows in each. Columns are listed by name."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for frame in frames for row in frame[taken.split()].itertuples(index=False, name=None))
        for some in batched(function(rows), size):
            yield pd.DataFrame(some, columns=given.split())
    return run


def _parts(size: int, rows: Iterator[tuple]) -> Iterator[tuple]:
    """Cut the sorted messages of a partition into parts of ``size``, with the best edits between any two tops."""
    number, last, part, begins = TaskContext.get().partitionId() << 24, None, [], False

    def parsed() -> tuple:
        paths = []
        for top in (START,) if begins else STACKS:
            tops: Tops = {top: (0, "", STACKS[top])}
            for _, _, role, _, fault in part:
                tops = read(tops, role[:1], fault)
            paths += [(top, end, cost, edits) for end, (cost, edits, _) in tops.items()]
        return number, *map(list, zip(*paths)), part[0][0], *list(map(list, zip(*part)))[1:]

    for *message, fault in rows:
        if part and (message[0] != part[0][0] or len(part) == size):
            yield parsed()
            # Only the first conversation of a partition may have begun in the one before.
            begins, number, part = message[0] != part[0][0], number + 1, []
        # Equal messages of one turn are neighbours.
        part.append((*message, "duplicate" if message == last and fault != "blank" else fault))
        last = message
    if part:
        yield parsed()


def _choose(rows: Iterator[tuple]) -> Iterator[tuple]:
    """For each part of the sorted conversations, the top it starts from and its edits."""
    conv, numbers = None, []
    # Cost and edits up to each top, and the top and number of edits before each part.
    best: dict[int, tuple[int, str, tuple]] = {}

    def chosen() -> Iterator[tuple]:
        complete = []
        for top, (cost, edits, way) in best.items():
            ends = insert({top: (cost, edits, STACKS[top])})
            complete += [(*ends[end][:2], way) for end in (START, EXCHANGES) if end in ends]
        _, edits, way = min(complete)
        cuts = [*[at for _, at in way], len(edits)]
        return zip(numbers, [top for top, _ in way], [edits[a:b] for a, b in zip(cuts, cuts[1:])])

    for part, own, *paths in rows:
        if numbers and own != conv:
            yield from chosen()
            numbers = []
        if not numbers:
            conv, best = own, {START: (0, "", ())}
        numbers.append(part)
        after: dict[int, tuple[int, str, tuple]] = {}
        for first, end, cost, edits in zip(*paths):
            if first in best:
                before, so_far, way = best[first]
                attempt = (before + int(cost), so_far + edits, (*way, (first, len(so_far))))
                after[end] = min(after.get(end, attempt), attempt)
        best = after
    if numbers:
        yield from chosen()


def _apply(rows: Iterator[tuple]) -> Iterator[tuple]:
    """One row for each edit of a part."""
    for part, conv, turns, roles, texts, faults, start, edits in rows:
        messages, stack = zip(turns, roles, texts, faults), STACKS[start]
        for place, edit in enumerate(edits):
            turn, old, text, fault = (None, None, "", None) if edit == "I" else next(messages)
            role = old if edit == "K" else None if edit == "D" else ROLES["a" if stack[0] == USER else "u"]
            stack = shift(stack, role[:1]) if role else stack
            cost = COSTS[edit] + TRUNCATED * (fault == "truncated" and edit != "D")
            yield conv, (part << 16) + place, edit, cost, turn, fault, old, role, text


def repair_conversations(messages: DataFrame, part_messages: int = PART_MESSAGES) -> DataFrame:
    """The cheapest edits that give every conversation an order of roles that the grammar accepts.

    ``messages`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Returns a
    row per edit: ``conv_id``, ``place`` (ascending within a conversation), ``edit`` (K, R, D or I),
    ``cost``, ``turn``, ``fault``, ``old_role``, ``role`` (null if deleted) and ``text``.

    Messages are read by turn, nulls first, then by role and text. A role counts by its first letter.
    A message's fault is ``blank`` (nothing but white space), else ``duplicate`` (role and text have
    occurred before in the conversation), else ``truncated`` (the end is none of ``.!?``). The first
    two must be deleted. Null roles and texts count as empty, and null ids are one conversation. An
    empty table gives an empty result. Parts of ``part_messages`` messages are parsed apart, which
    changes no result.
    """
    ending = "rtrim('\t\n\u000b\f\r ', text)"
    rows = stored(messages.select(
        F.col("conv_id").cast("string").alias("conv"), F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
        .withColumns({"digest": F.md5("text"), "ending": F.expr(f"right({ending}, 1)")}))
    same = ["conv", "role", "digest"]
    # A struct makes a null turn the smallest. Aggregates are stored, as Spark then splits frequent keys in joins.
    first = stored(rows.groupBy(*same).agg(F.min(F.struct("turn")).alias("first_turn")))
    old = first.alias("f").join(rows.alias("r"), F.expr(" AND ".join(f"r.{c} <=> f.{c}" for c in same)), "right")
    fault = F.expr("CASE WHEN ending = '' THEN 'blank' WHEN NOT turn <=> first_turn.turn THEN 'duplicate' "
                   "WHEN ending NOT IN ('.', '!', '?') THEN 'truncated' END")
    order = ["conv", "turn", "role"]
    parts = stored(old.select("r.*", "first_turn").withColumn("fault", fault)
                   .repartitionByRange(*order, F.left("text", F.lit(32)))
                   .sortWithinPartitions(*order, "text").withColumn("turn", F.col("turn").cast("string"))
                   .mapInPandas(by_rows(partial(_parts, part_messages), "conv turn role text fault", "part first end cost edits conv turns roles texts faults"),
                                "part long, first array<int>, end array<int>, cost array<long>, edits array<string>, conv string, "
                                "turns array<string>, roles array<string>, texts array<string>, faults array<string>"))
    chosen = (parts.select("part", "conv", "first", "end", "cost", "edits").repartition("conv").sortWithinPartitions("conv", "part")
              .mapInPandas(by_rows(_choose, "part conv first end cost edits", "part start chosen"), "part long, start int, chosen string"))
    edits = parts.drop("first", "end", "cost", "edits").join(chosen, "part").mapInPandas(
        by_rows(_apply, "part conv turns roles texts faults start chosen", "conv place edit cost turn fault old_role role text", 5000),
        "conv string, place long, edit string, cost long, turn string, fault string, old_role string, role string, text string")
    return edits.select(F.col("conv").cast(messages.schema["conv_id"].dataType).alias("conv_id"), "place", "edit", "cost",
                        F.col("turn").cast("long").alias("turn"), "fault", "old_role", "role", "text")


def repair_report(messages: DataFrame) -> DataFrame:
    """Faults, edits and a digest of the repaired text for every conversation.

    ``conv_id``, ``gaps`` (missing turn numbers), ``blank``, ``duplicate``, ``truncated``, ``illegal``
    (neighbouring roles that the grammar forbids), ``cost``, ``audit`` (the edits as letters) and
    ``repaired_sha256`` of the lines ``role:text``. The digest needs a whole conversation in one row.
    """
    edits = F.array_sort(F.collect_list(F.struct("place", "edit", "old_role", "role", "text")))
    turns = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    faults = [F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")]
    found = repair_conversations(messages).groupBy("conv_id").agg(
        F.coalesce(turns, F.lit(0)).cast("long").alias("gaps"), *faults, F.sum("cost").alias("cost"), edits.alias("edits"))
    return found.withColumn("initials", F.expr("transform(filter(edits, e -> e.edit != 'I'), e -> left(e.old_role, 1))")).selectExpr(
        "conv_id", "gaps", "blank", "duplicate", "truncated",
        """CAST(size(filter(initials, (x, i) -> i > 0 AND concat(initials[greatest(i - 1, 0)], x) NOT IN ('su', 'ua', 'au')))
           AS BIGINT) AS illegal""", "cost", "array_join(transform(edits, e -> e.edit), '') AS audit",
        "sha2(array_join(transform(filter(edits, e -> e.role IS NOT NULL), e -> concat(e.role, ':', e.text)), '\n'), 256)"
        " AS repaired_sha256")
