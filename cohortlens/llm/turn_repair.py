"""Repair of broken conversations by aligning their turns to the form of a proper one.

In a proper conversation user and assistant alternate, the user first and the assistant last,
after at most one system turn. The turns of a conversation are aligned by edit distance to
each target string of that form whose length is feasible, inside a band that the cheapest
repair found so far allows. Of equally cheap repairs the one with the least audit string wins.

Turns reach a task in order. A conversation longer than a block is repaired block by block:
each block is aligned for every role that may come before and after it, and the cheapest
chains are carried on. So a conversation of any length needs the memory of one block.
"""

from __future__ import annotations

import os.path
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from hashlib import sha256

import pyarrow as pa

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
#: Turns aligned at once.
BLOCK = 32
#: Word characters: anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]"
NAMES = {"u": "user", "a": "assistant"}
#: Legal next roles by the role before; "" is the beginning.
NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}
LAST = ("", "a")


def _targets(before: str, most: int) -> Iterator[str]:
    """All strings of up to ``most`` roles that may follow ``before``, one of each length and first role."""
    yield ""
    for first in NEXT[before]:
        target = first
        while len(target) <= most:
            yield target
            target += NEXT[target[-1]]


def align(turns: str, target: str, limit: int) -> tuple[int, str] | None:
    """The cheapest edits that give ``turns`` the roles of ``target``, and the least audit of these.

    ``turns`` has two characters a turn: its role's initial and its fault (``d`` must go, ``t`` is
    cut short, ``-`` has none). None if they cost more than ``limit``.
    """
    n, m = len(turns) // 2, len(target)
    none = limit + 1
    # A path that leaves this band deletes or inserts too much.
    low, high = -(limit // DELETE), limit // INSERT
    after = [none] * (m + 2)
    costs = []
    for i in range(n, -1, -1):
        row = [none] * (m + 2)
        for j in range(min(m, i + high), max(0, i + low) - 1, -1):
            best = 0 if i == n and j == m else none
            if i < n:
                best = min(best, after[j] + DELETE)
                if j < m and (step := _match(turns, i, target[j])) is not None:
                    best = min(best, after[j + 1] + step[0])
            if j < m and target[j] != "s":
                best = min(best, row[j + 1] + INSERT)
            row[j] = min(best, none)
        costs.append(row)
        after = row
    if after[0] > limit:
        return None
    costs.reverse()
    audit, i, j = [], 0, 0
    while i < n or j < m:
        left = costs[i][j]
        step = _match(turns, i, target[j]) if i < n and j < m else None
        if i < n and costs[i + 1][j] + DELETE == left:
            audit.append("D")
            i += 1
        elif j < m and target[j] != "s" and costs[i][j + 1] + INSERT == left:
            audit.append("I")
            j += 1
        else:
            audit.append(step[1])
            i, j = i + 1, j + 1
    return after[0], "".join(audit)


def _match(turns: str, i: int, role: str) -> tuple[int, str] | None:
    """Cost and letter of keeping turn i in a role, if that is allowed."""
    own, fault = turns[2 * i : 2 * i + 2]
    if fault == "d" or (own != role and role == "s"):
        return None
    extra = TRUNCATED if fault == "t" else 0
    return (extra, "K") if own == role else (REROLE + extra, "R")


@lru_cache(maxsize=100_000)
def repairs(turns: str, before: str = "", whole: bool = True) -> dict[str, tuple[int, str, str]]:
    """The cheapest repair for each role that may come last: cost, audit and target roles.

    ``before`` is the role that the turns follow. With ``whole`` only the best repair that may
    end a conversation is given.
    """
    n = len(turns) // 2
    stay = n - turns[1::2].count("d")
    ends = {}
    # Near lengths first: they give a low cost early, which narrows the band of all others.
    # Longer targets need three inserted turns or more, which is never cheapest.
    for target in sorted(_targets(before, stay + 3), key=lambda t: abs(len(t) - stay)):
        last = target[-1:] or before
        if whole and last not in LAST:
            continue
        key = "" if whole else last
        known = ends.get(key)
        limit = known[0] if known else DELETE * n + INSERT * len(target) + TRUNCATED
        least = max(len(target) - stay, 0) * INSERT + max(n - len(target), 0) * DELETE
        if least <= limit and (found := align(turns, target, limit)) and (not known or found < known[:2]):
            ends[key] = (*found, target)
    return ends


def _edited(audit: str, target: str, rows: list[tuple[str, str]]) -> Iterator[str]:
    """The repaired turns as ``role:text``."""
    row, place = iter(rows), iter(target)
    for letter in audit:
        role, text = next(row) if letter != "I" else ("", "")
        if letter != "D":
            to = next(place)
            yield f"{role if letter == 'K' else NAMES[to]}:{text}"


@dataclass
class _Chain:
    """A repair of all turns so far: cost, running hash, turns left, and audit since it parted from the others."""

    cost: int
    digest: object
    turns: int
    audit: str = ""

    def extended(self, cost: int, audit: str, target: str, rows: list[tuple[str, str]]) -> _Chain:
        digest, turns = self.digest.copy(), self.turns
        for line in _edited(audit, target, rows):
            digest.update(("\n" if turns else "").encode() + line.encode())
            turns += 1
        return _Chain(self.cost + cost, digest, turns, self.audit + audit)


class _Conversation:
    """One conversation while its turns come in."""

    def __init__(self, conv_id):
        self.conv_id, self.chains, self.audit = conv_id, {"": _Chain(0, sha256(), 0)}, []
        self.codes, self.rows, self.role = [], [], None
        self.blank = self.duplicate = self.truncated = self.illegal = self.distinct = 0
        self.first = self.last = None

    def add(self, turn, role: str, text: str, fault: str) -> None:
        if turn is not None and turn != self.last:
            self.first, self.last, self.distinct = turn if self.first is None else self.first, turn, self.distinct + 1
        self.blank += fault == "blank"
        self.duplicate += fault == "duplicate"
        self.truncated += fault == "truncated"
        initial = role[:1]
        self.illegal += self.role is not None and self.role + initial not in ("su", "ua", "au")
        self.role = initial
        self.codes.append((initial if initial in ("s", "u", "a") else "-") + {"": "-", "truncated": "t"}.get(fault, "d"))
        self.rows.append((role, text))
        if len(self.rows) == 2 * BLOCK:
            self._advance(BLOCK, False)

    def _advance(self, n: int, whole: bool) -> None:
        """Carries the cheapest chains over the next ``n`` turns."""
        turns, rows = "".join(self.codes[:n]), self.rows[:n]
        best = {}
        for before, chain in self.chains.items():
            for last, (cost, audit, target) in repairs(turns, before, whole).items():
                rank = (chain.cost + cost, chain.audit + audit)
                if last not in best or rank < best[last][0]:
                    best[last] = (rank, chain, cost, audit, target)
        self.chains = {last: chain.extended(cost, audit, target, rows)
                       for last, (_, chain, cost, audit, target) in best.items()}
        common = os.path.commonprefix([chain.audit for chain in self.chains.values()])
        self.audit.append(common)
        for chain in self.chains.values():
            chain.audit = chain.audit[len(common):]
        del self.codes[:n], self.rows[:n]

    def result(self) -> tuple:
        while len(self.rows) > BLOCK:
            self._advance(BLOCK, False)
        self._advance(len(self.rows), True)
        chain = self.chains[""]
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.distinct
        return (self.conv_id, gaps, self.blank, self.duplicate, self.truncated, self.illegal, chain.cost,
                "".join(self.audit), chain.digest.hexdigest())


COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held, done = None, []

    def output() -> pa.RecordBatch:
        columns = list(zip(*done)) or [()] * 9
        types = [kind, *[pa.int64()] * len(COUNTS), pa.string(), pa.string()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                          names=["conv_id", *COUNTS, "audit", "repaired_sha256"])

    for batch in batches:
        kind = batch.column("conv_id").type
        for conv_id, turn, role, text, fault in zip(*(batch.column(c).to_pylist() for c in
                                                      ("conv_id", "turn", "role", "text", "fault"))):
            if held is None or held.conv_id != conv_id:
                if held is not None:
                    done.append(held.result())
                held = _Conversation(conv_id)
            if fault != "none left":
                held.add(turn, role, text, fault)
        yield output()
        done.clear()
    if held is not None:
        done.append(held.result())
        yield output()


def with_faults(turns: DataFrame) -> DataFrame:
    """``turns`` (conv_id, turn, role, text) with ``fault``: the first of blank, duplicate and truncated that holds.

    A turn is blank without any character but white space, a duplicate if role and text occurred
    earlier in its conversation, and truncated if it doesn't end in ``.``, ``!`` or ``?``.
    Turns are dealt out by what they say, so a long conversation spreads over many tasks.
    """
    same = Window.partitionBy("conv_id", "said").orderBy("turn")
    return (turns.withColumn("said", F.sha2(F.concat_ws(":", F.length("role"), "role", "text"), 256))
            .withColumn("fault", F.when(~F.col("text").rlike(WORD), "blank")
                        .when(F.row_number().over(same) > 1, "duplicate")
                        .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated").otherwise(""))
            .drop("said"))


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """What is wrong with each conversation of ``turns`` (conv_id, turn, role, text) and its cheapest repair.

    Keeping a turn is free. Giving it another role costs 1, deleting it 2, inserting an empty
    one 5, and leaving a truncated one 5. Blank turns and duplicates must go. ``audit`` has a
    letter for each edit (K, R, D, I). ``repaired_sha256`` is the hash of the repaired turns.

    Turns go by ``turn`` (nulls first), then role and text. A null role or text counts as one
    space; other columns are ignored. ``conversations`` (conv_id) may name conversations that
    have lost all turns: they get zeros and an empty audit. Null is an id like any other.
    """
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"),
                        F.coalesce("text", F.lit(" ")).alias("text"))
    rows = with_faults(rows)
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id").distinct().withColumn("fault", F.lit("none left")),
                                allowMissingColumns=True)
    id_type = turns.schema["conv_id"].dataType.simpleString()
    counts = ", ".join(f"{c} bigint" for c in COUNTS)
    return (rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
            .mapInArrow(_repair, f"conv_id {id_type}, {counts}, audit string, repaired_sha256 string"))
