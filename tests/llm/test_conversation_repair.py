import hashlib
import heapq

from hypothesis import given, settings
from hypothesis import strategies as st

from paylake.llm import conversation_repair as cr


def plain_edits(signs):
    """The cheapest edits, ties by ASCII order, by searching all of them from the front."""
    follows = {0: (1, 2), 1: (2,), 2: (3,), 3: (2,)}
    heap, done = [(0, "", 0, 0)], set()
    while heap:
        cost, audit, at, state = heapq.heappop(heap)
        if at == len(signs) and state in (0, 3):
            return cost, audit
        if (at, state) in done:
            continue
        done.add((at, state))
        for role in follows[state]:
            if role > 1:
                heapq.heappush(heap, (cost + 5, audit + "I", at, role))
        if at == len(signs):
            continue
        fault, initial = divmod(signs[at], 4)
        heapq.heappush(heap, (cost + 2, audit + "D", at + 1, state))
        for role in follows[state] if fault in (0, 3) else ():
            extra = 5 * (fault == 3)
            if role == initial + 1:
                heapq.heappush(heap, (cost + extra, audit + "K", at + 1, role))
            if role > 1:
                heapq.heappush(heap, (cost + 1 + extra, audit + "R", at + 1, role))


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.integers(0, 15), max_size=14))
def test_edits_are_the_cheapest(signs):
    edits = [edit for row in cr.cheapest_edits(bytes(signs)) for edit in row]
    audit = "".join(letter for letter, _ in edits)
    cost = sum(cr.EDIT_COST[letter] for letter in audit)
    own = [letter for letter in audit if letter != "I"]
    cost += 5 * sum(sign // 4 == 3 and letter != "D" for sign, letter in zip(signs, own))
    assert (cost, audit) == plain_edits(signs)


def test_long_conversation():
    audit = "".join(letter for row in cr.cheapest_edits(bytes([0] + [1, 2] * 300_000 + [1])) for letter, _ in row)
    assert audit == "K" * 600_001 + "D"


# The turns below are made up for this test.
ROWS = [
    (1, 3, "assistant", "Fine.", 0),
    (1, 1, "user", "How are you?", 0),
    (1, 1, "user", "How are you?", 0),
    (1, 5, "user", "\t ", 0),
    (1, 9, "user", "And then", 0),
    (2, None, "tool", "Well.", 0),
    (2, None, None, None, 0),
    (3, 0, "system", "Be kind.", 0),
    (None, 0, "user", "Alone. ", 0),
    (None, 1, "", "é!", 0),
]


def test_small_and_odd_rows(spark):
    turns = spark.createDataFrame(ROWS, "conv_id long, turn long, role string, text string, edit int")
    got = {}
    for r in cr.repair_conversations(turns).collect():
        got.setdefault(r.conv_id, []).append((r.turn, r.found_role, r.fault, r.edit, r.role, r.text))
    assert got[1] == [
        (1, "user", "", "K", "user", "How are you?"),
        (1, "user", "duplicate", "D", None, "How are you?"),
        (3, "assistant", "", "K", "assistant", "Fine."),
        (5, "user", "blank", "D", None, "\t "),
        (9, "user", "truncated", "D", None, "And then"),
    ]
    assert [row[2:5] for row in got[2]] == [("blank", "D", None), ("", "D", None)]
    assert [row[3] for row in got[3]] == ["D"]
    assert [row[4:] for row in got[None]] == [("user", "Alone. "), ("assistant", "é!")]
    reports = {r.conv_id: tuple(r)[1:] for r in cr.report_repairs(turns).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert reports[1] == (5, 1, 1, 1, 2, 6, "KDKDD", digest("user:How are you?\nassistant:Fine."))
    assert reports[2] == (0, 1, 0, 0, 1, 4, "DD", digest(""))
    assert reports[None] == (0, 0, 0, 0, 1, 1, "KR", digest("user:Alone. \nassistant:é!"))
    assert cr.repair_conversations(turns.limit(0)).count() == cr.report_repairs(turns.limit(0)).count() == 0


def test_conversation_over_many_batches(spark):
    turns = spark.range(2501).selectExpr(
        "cast(id % 2 as string) conv_id", "id turn", "if(id % 4 < 2, 'user', 'assistant') role", "concat('Turn ', id, '.') text"
    )
    reports = {r.conv_id: r for r in cr.report_repairs(turns).collect()}
    assert reports["0"].audit == "K" * 1250 + "D" and reports["1"].audit == "K" * 1250
    assert reports["1"].gaps == 1249 and reports["1"].cost == 0
