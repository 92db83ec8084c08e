"""Conversation repair against a search over all edits, on made-up chat turns."""

import random
from hashlib import sha256

from cohortlens.llm import turn_repair

NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}


def cheapest(codes):
    """Least (cost, audit) by trying every edit turn by turn; a state is the last role given out."""
    def with_inserts(states):
        grown = True
        while grown:
            grown = False
            for last, (cost, audit) in list(states.items()):
                for role in NEXT[last].replace("s", ""):
                    if (cost + 5, audit + "I") < states.get(role, (10**9,)):
                        states[role], grown = (cost + 5, audit + "I"), True
        return states

    states = {"": (0, "")}
    for own, fault in zip(codes[::2], codes[1::2]):
        after = {}
        for last, (cost, audit) in with_inserts(states).items():
            options = [(last, (cost + 2, audit + "D"))]
            if fault != "d":
                extra = 5 * (fault == "t")
                options += [(role, (cost + extra + (own != role), audit + ("K" if own == role else "R")))
                            for role in NEXT[last] if own == role or role != "s"]
            for role, found in options:
                after[role] = min(found, after.get(role, found))
        states = after
    return min(found for last, found in with_inserts(states).items() if last in ("", "a"))


def codes(draw, n):
    return "".join(draw.choice("suaua-") + draw.choice("----dt") for _ in range(n))


def test_short_conversations():
    draw = random.Random(1)
    for _ in range(3000):
        turns = codes(draw, draw.randint(0, 10))
        assert turn_repair.repairs(turns)[""][:2] == cheapest(turns)


def test_conversation_longer_than_a_block(spark):
    draw = random.Random(2)
    roles = {"s": "system", "u": "user", "a": "assistant", "-": "tool"}
    faults = {"-": ("{}.", ""), "d": (" ", "blank"), "t": ("{}", "truncated")}
    want, rows = {}, []
    for conv_id, n in enumerate([1, 31, 32, 33, 64, 65, 400]):
        turns = codes(draw, n)
        want[conv_id] = (*cheapest(turns), turns[1::2].count("d"), turns[1::2].count("t"))
        rows += [(conv_id, turn, roles[turns[2 * turn]], faults[turns[2 * turn + 1]][0].format(turn)) for turn in range(n)]
    # Blank turns that repeat a role are blank, not duplicates.
    out = turn_repair.repair_conversations(
        spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string").repartition(5)).collect()
    assert {r.conv_id: (r.cost, r.audit, r.blank, r.truncated) for r in out} == want
    assert not any(r.duplicate or r.gaps for r in out)


def test_odd_rows(spark):
    rows = [(1, 4, "user", "Hi."), (1, 5, "user", "Hi."), (1, 7, "assistant", "Yes."), (1, None, None, None),
            (None, 1, "user", "Lost?"), (None, 1, "user", "Lost?"), (2, 1, "system", "Be kind."), (2, 2, "user", "Why"),
            (2, 3, "assistant", "So. \n")]
    turns = spark.createDataFrame([(*r, "other") for r in rows], "conv_id int, turn int, role string, text string, fault string")
    named = spark.createDataFrame([(1,), (3,), (3,)], "conv_id int")
    out = {r.conv_id: tuple(r)[1:] for r in turn_repair.repair_conversations(turns, named).collect()}
    digest = lambda *lines: sha256("\n".join(lines).encode()).hexdigest()
    # gaps, blank, duplicate, truncated, illegal, cost, audit
    assert out == {
        1: (1, 1, 1, 0, 2, 4, "DKDK", digest("user:Hi.", "assistant:Yes.")),
        None: (0, 0, 1, 0, 1, 4, "DD", digest()),
        2: (0, 0, 0, 1, 0, 3, "RDK", digest("user:Be kind.", "assistant:So. \n")),
        3: (0, 0, 0, 0, 0, 0, "", digest())}


def test_empty_table(spark):
    none = spark.createDataFrame([], "conv_id bigint, turn bigint, role string, text string")
    assert turn_repair.repair_conversations(none).collect() == []
