"""Repairs against a search over all edits; every turn is made up for the tests."""

import heapq
import random
import re

from viatico.llm import conversations


def cheapest(marks):
    """Cost and edits of the cheapest repair: tries edits in order of cost, then of the alphabet."""
    waiting, done = [(0, "", 0, "")], set()
    while waiting:
        cost, edits, at, roles = heapq.heappop(waiting)
        if at == len(marks) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, edits
        if (at, roles) in done:
            continue
        done.add((at, roles))
        ways = [(5, "I", at, role) for role in "ua"]
        if at < len(marks):
            mark = marks[at]
            ways.append((2, "D", at + 1, ""))
            if mark != "-":
                extra = 5 if mark.isupper() else 0
                ways += [(extra, "K", at + 1, mark.lower()), (1 + extra, "R", at + 1, "u"), (1 + extra, "R", at + 1, "a")]
        for price, edit, to, role in ways:
            if re.fullmatch("s?(ua)*u?", roles + role):
                heapq.heappush(waiting, (cost + price, edits + edit, to, roles + role))


def test_parser_finds_the_cheapest_edits():
    rng = random.Random(4)
    for marks in ["", "s", "-", "u", "a", "S", *("".join(rng.choice("suaxSUAX--uaua") for _ in range(rng.randrange(1, 9)))
                                                for _ in range(400))]:
        cost, edits, roles = conversations.parse(marks)
        assert (cost, edits) == cheapest(marks), marks
        assert re.fullmatch("(s?(ua)+)?", roles.replace(" ", ""))


def test_long_conversation_takes_linear_time():
    cost, edits, _ = conversations.parse("uua" * 40_000)
    assert cost == 20_000 * cheapest("uua" * 2)[0] and len(edits) == 120_000


def test_repair_of_odd_turns(spark):
    schema = "conv_id long, turn long, role string, text string, cost string"
    turns = spark.createDataFrame([
        (1, 0, "system", "Be kind.", "x"), (1, 1, "user", "Hi!", "x"), (1, 2, "assistant", "Hello.", "x"),
        (2, 5, "user", "Why?", "x"), (2, 5, "user", "Why?", "x"), (2, 9, "tool", "Because.", "x"),
        (3, 1, "user", " \n", "x"), (3, 2, None, None, "x"), (3, None, "assistant", "no end", "x"),
        (None, None, "user", "Who?", None), (None, 1, "assistant", "Me.", None)], schema)
    asked = spark.createDataFrame([(1,), (2,), (3,), (4,), (4,), (None,)], "conv_id long")
    found = {r.conv_id: r for r in conversations.repair(turns, asked).collect()}
    pairs = lambda r: [(t.role, t.text) for t in r.turns]
    assert set(found) == {1, 2, 3, 4, None}
    assert found[1].edits == "KKK" and found[1].cost == 0
    assert pairs(found[2]) == [("user", "Why?"), ("assistant", "Because.")]
    assert (found[2].gaps, found[2].duplicate, found[2].edits, found[2].cost, found[2].illegal) == (3, 1, "KDR", 3, 2)
    assert (found[3].blank, found[3].truncated, found[3].edits, found[3].gaps) == (2, 1, "DDD", 0)
    assert found[4].edits == "" and found[4].turns == [] and found[4].cost == 0
    assert pairs(found[None]) == [("user", "Who?"), ("assistant", "Me.")]


def test_no_turns(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert conversations.repair(turns).count() == 0


def test_conversations_across_batches(spark):
    turns = spark.range(30_000).selectExpr(
        "id div 10 as conv_id", "id % 10 as turn", "if(id % 2 = 0, 'user', 'assistant') as role", "concat(id, '.') as text")
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        rows = conversations.repair(turns).selectExpr("conv_id", "edits", "size(turns) as n").collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert len(rows) == 3000 and {(r.edits, r.n) for r in rows} == {("K" * 10, 10)}
