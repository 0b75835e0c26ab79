"""Cheapest repairs of conversations, found as shortest paths by an auction algorithm.

A repaired conversation is empty, or an optional system turn and then pairs of a user's and an
assistant's turn. Its turns so far and the role before them make a lattice, in which every edit of a turn
is an arc with a small whole cost. The auction grows a path from the start: where its last node's price is
below the cheapest way on, the price rises to it and the path gives that node up; otherwise it goes on.
When it has reached the end, the prices are distances, every arc of a shortest path is tight, and the
path whose edits come first in the alphabet is read off.

Long conversations are cut into blocks that are solved by themselves. Only the costs between the roles at
both ends of each block, and the role that each starts with, are passed along the conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rootscope.session import cut_lineage

DELETE, INSERT, KEEP, REROLE = "DIKR"
COSTS = {DELETE: 4, INSERT: 3, KEEP: 0, REROLE: 3}
TRUNCATED_COST = 3
BLOCK_TURNS = 64

#: States: nothing yet, after a system turn, after a user's, after an assistant's. Which one each role leads to.
FOLLOWS = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
#: The state after an inserted or renamed turn: its role is the only one of user and assistant that fits.
ADDED = (2, 2, 3, 2)
ROLES = {2: "user", 3: "assistant"}
#: What is left to pay in each state after the last turn, by inserting what is missing.
LAST_COSTS = (0, 6, 3, 0)
NEVER = 2**40

BLANK, DUPLICATE, TRUNCATED, SOUND = "bdt-"


class Lattice:
    """Edits of a block's turns, given as initials of roles and faults; ends holds the costs after it."""

    def __init__(self, initials: str, faults: str, ends: tuple[int, ...] = LAST_COSTS, last: bool = True):
        self.turns, self.ends, self.last = list(zip(initials, faults)), ends, last
        self.end = 4 * len(initials) + 4
        self.prices = [0] * (self.end + 1)
        self.arcs: list[list[tuple[str, int, int]] | None] = [None] * self.end

    def ways(self, node: int) -> list[tuple[str, int, int]]:
        """The arcs (edit, cost, next node) from a node, in the order of their edits."""
        if self.arcs[node] is None:
            place, state = divmod(node, 4)
            insert = (INSERT, COSTS[INSERT], 4 * place + ADDED[state])
            if place == len(self.turns):
                if self.last:
                    self.arcs[node] = [("", 0, self.end)] if state in (0, 3) else [insert]
                else:
                    self.arcs[node] = [("", self.ends[state], self.end)] if self.ends[state] < NEVER else []
                return self.arcs[node]
            initial, fault = self.turns[place]
            arcs = [(DELETE, COSTS[DELETE], node + 4), insert]
            if fault not in (BLANK, DUPLICATE):
                more = TRUNCATED_COST if fault == TRUNCATED else 0
                if initial in FOLLOWS[state]:
                    arcs.append((KEEP, COSTS[KEEP] + more, 4 * place + 4 + FOLLOWS[state][initial]))
                arcs.append((REROLE, COSTS[REROLE] + more, 4 * place + 4 + ADDED[state]))
            self.arcs[node] = arcs
        return self.arcs[node]

    def settle(self, node: int) -> int:
        """Run the auction from a node until its price is its distance to the end."""
        prices, path = self.prices, [node]
        while path[-1] != self.end:
            here = path[-1]
            least, onward = min(((cost + prices[there], there) for _, cost, there in self.ways(here)),
                                default=(NEVER, self.end))
            if prices[here] < least:
                prices[here] = least
                if len(path) > 1:
                    path.pop()
            else:
                path.append(onward)
        return prices[node]

    def first_path(self, state: int) -> tuple[str, int]:
        """Of the cheapest edits from a state, those first in the alphabet, and the state that they end in."""
        node, edits = state, ""
        self.settle(node)
        while True:
            for edit, cost, there in self.ways(node):
                if self.prices[node] == cost + self.prices[there] and (
                        there == self.end or self.prices[node] == cost + self.settle(there)):
                    break
            if there == self.end:
                return edits, node % 4
            node, edits = there, edits + edit


def block_costs(initials: str, faults: str) -> list[int]:
    """The least cost of a block from each state before it to each after it, row by row."""
    n, kept = len(initials), [4 * (len(initials) - 1) + TRUNCATED_COST * (f == TRUNCATED)
                              for i, f in zip(initials, faults) if i == "s" and f in (TRUNCATED, SOUND)]
    # Deleting all turns leaves a state as it is; the first two are not reached otherwise, but by a system turn.
    costs = [[4 * n, min(kept, default=NEVER)], [NEVER, 4 * n], [NEVER, NEVER], [NEVER, NEVER]]
    for after in (2, 3):
        lattice = Lattice(initials, faults, tuple(0 if state == after else NEVER for state in range(4)), last=False)
        for state in range(4):
            costs[state].append(lattice.settle(state))
    return sum(costs, [])


def _blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Runs of up to BLOCK_TURNS ordered turns of a conversation, numbered in their order."""
    number = TaskContext.get().partitionId() << 33
    current, turns, whole, done = None, [], False, []

    def close(ended: bool) -> None:
        nonlocal number
        if turns:
            initials, faults, rows = zip(*turns)
            initials, faults = "".join(initials), "".join(faults)
            # The costs of a block that is a whole conversation are not needed.
            done.append((current, number, initials, faults, rows, [] if whole and ended else block_costs(initials, faults)))
            number += 1

    for batch in batches:
        for conv_id, *turn in batch.itertuples(index=False):
            if conv_id != current or len(turns) == BLOCK_TURNS:
                close(conv_id != current)
                # What stands before the first conversation of a partition is not known.
                current, turns, whole = conv_id, [], current is not None and conv_id != current
            turns.append(turn)
        yield pd.DataFrame(done, columns=["conv_id", "block", "initials", "faults", "rows", "costs"])
        done = []
    close(False)
    yield pd.DataFrame(done, columns=["conv_id", "block", "initials", "faults", "rows", "costs"])


def _costs_after(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """From the last block of each conversation to the first: the costs after each, by the state there."""
    ends = LAST_COSTS
    for batch in batches:
        found = []
        for costs, first, last in zip(batch["costs"], batch["first"], batch["last"]):
            ends = LAST_COSTS if last else ends
            found.append(list(ends))
            if not first:
                ends = tuple(min(int(costs[4 * q + r]) + ends[r] for r in range(4)) for q in range(4))
        yield batch.drop(columns="costs").assign(ends=found)


def _edits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """From the first block to the last: one row for each edit, with the role that it gives a turn."""
    then = 0
    for batch in batches:
        out = []
        for conv_id, block, initials, faults, rows, first, paths in batch.itertuples(index=False):
            state = 0 if first else then
            edits, then = paths[state]["edits"], int(paths[state]["state"])
            turns = zip(initials, faults, rows)
            for step, edit in enumerate(edits):
                initial, fault, row = (None,) * 3 if edit == INSERT else next(turns)
                added = edit in (INSERT, REROLE)
                state = ADDED[state] if added else FOLLOWS[state][initial] if edit == KEEP else state
                out.append((conv_id, block, step, edit, fault, row and str(row), ROLES[state] if added else None))
        yield pd.DataFrame(out, columns=["conv_id", "block", "step", "edit", "fault", "row", "new_role"])


def _numbered(turns: DataFrame) -> DataFrame:
    """Stored turns with a row number from 1; null roles and texts are empty."""
    filled = [F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")]
    return cut_lineage(turns.select((F.monotonically_increasing_id() + 1).alias("row"), "conv_id", "turn", *filled))


def _with_faults(rows: DataFrame) -> DataFrame:
    """Each row's initial and first fault, without its text."""
    same = F.sha2(F.concat_ws(":", F.coalesce(F.col("conv_id").cast("string"), F.lit("")), F.length("role"), "role", "text"), 256)
    fault = (F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), BLANK)
             .when(F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), SOUND).otherwise(TRUNCATED))
    initial = F.substring("role", 1, 1)
    order = F.struct(F.coalesce(F.col("turn").cast("long"), F.lit(-2**63)).alias("turn"), "row")
    rows = rows.select("row", "conv_id", "turn", "role", F.substring("text", 1, 50).alias("begins"), same.alias("same"), order.alias("order"), fault.alias("fault"),
                       F.when(initial.isin("s", "u", "a"), initial).otherwise("-").alias("initial"))
    repeated = rows.groupBy("same").agg(F.min("order").alias("earliest"), F.count("*").alias("n")).where("n > 1")
    duplicate = (F.col("fault") != BLANK) & (F.col("order") > F.col("earliest"))
    return (rows.join(repeated, "same", "left")
            .withColumn("fault", F.when(duplicate, DUPLICATE).otherwise(F.col("fault"))))


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The cheapest edits that give each conversation (conv_id, turn, role, text) a regular structure.

    Columns: conv_id; block and step, which order its edits; edit, KEEP, DELETE, REROLE (to user or
    assistant) or INSERT (an empty turn); fault, the turn's first fault of BLANK (nothing but white
    space), DUPLICATE (its role and text stood earlier), TRUNCATED (no sign ends the last sentence),
    else SOUND; turn, role and text as given; new_role, that of a renamed or inserted turn. Blank and
    repeated turns are always deleted. Of equally cheap repairs, the one whose edits come first in the
    alphabet is chosen.

    Turns are taken in the order of turn (null first), then of role and how the text begins. Roles count by their
    first letter, s, u or a. Null roles and texts are empty. Rows without a conv_id are one conversation.
    """
    rows = _numbered(turns)
    order = [F.col("conv_id"), F.col("turn").asc_nulls_first(), F.col("role"), F.col("begins"), F.col("same"), F.col("row")]
    as_text = F.coalesce(F.col("conv_id").cast("string"), F.lit("")).alias("conv_id")  # pandas has no null among whole numbers
    # Dealt by ranges, so that a long conversation lies in many partitions; their numbers keep its order.
    blocks = cut_lineage(
        _with_faults(rows).repartitionByRange(*order).sortWithinPartitions(*order).select(as_text, "initial", "fault", "row")
        .mapInPandas(_blocks, "conv_id string, block long, initials string, faults string, rows array<long>, costs array<long>"))

    back = Window.partitionBy("conv_id").orderBy(F.desc("block"))
    ends = (blocks.withColumn("last", F.lag("block").over(back).isNull()).withColumn("first", F.lead("block").over(back).isNull())
            .mapInPandas(_costs_after, "conv_id string, block long, initials string, faults string, rows array<long>, "
                                       "last boolean, first boolean, ends array<long>"))

    @F.pandas_udf("array<struct<edits: string, state: int>>")
    def solve(initials: pd.Series, faults: pd.Series, after: pd.Series, first: pd.Series, last: pd.Series) -> pd.Series:
        out = []
        for i, f, costs, starts, stops in zip(initials, faults, after, first, last):
            lattice = Lattice(i, f, tuple(map(int, costs)), bool(stops))
            out.append([dict(zip(("edits", "state"), lattice.first_path(state))) for state in range(1 if starts else 4)])
        return pd.Series(out, dtype=object)

    forth = Window.partitionBy("conv_id").orderBy("block")
    # A given number of partitions: by the few bytes here, adaptive execution would solve all blocks in one task.
    partitions = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    solved = (ends.repartition(partitions, "block").withColumn("paths", solve("initials", "faults", "ends", "first", "last"))
              .withColumn("first", F.lag("block").over(forth).isNull()))
    edits = solved.select("conv_id", "block", "initials", "faults", "rows", "first", "paths").mapInPandas(
        _edits, "conv_id string, block long, step int, edit string, fault string, row string, new_role string")
    edits = (edits.withColumn("conv_id", F.when(F.col("conv_id") != "", F.col("conv_id")).cast("long"))
             .withColumn("row", F.coalesce(F.col("row").cast("long"), -F.col("block"))))  # inserted turns match no row
    return (edits.join(rows.drop("conv_id"), "row", "left")
            .select("conv_id", "block", "step", "edit", "fault", "turn", "role", "text", "new_role"))


AUDIT = ("conv_id string, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
         "repaired_sha256 string")


class Audit:
    """Sums up the edits of one conversation, given in order."""

    def __init__(self) -> None:
        self.turns, self.last_turn, self.first_turn = 0, None, None
        self.faults = dict.fromkeys((BLANK, DUPLICATE, TRUNCATED, SOUND), 0)
        self.illegal, self.cost, self.initial = 0, 0, None
        self.edits: list[str] = []
        self.repaired, self.kept = hashlib.sha256(), 0

    def add(self, edit: str, fault: str | None, turn: float, role: str | None, text: str | None, new_role: str | None) -> None:
        self.edits.append(edit)
        self.cost += COSTS[edit] + TRUNCATED_COST * (fault == TRUNCATED and edit != DELETE)
        if edit != INSERT:
            self.faults[fault] += 1
            if self.initial is not None:
                self.illegal += self.initial + role[:1] not in ("su", "ua", "au")
            self.initial = role[:1]
            if turn == turn and turn is not None and turn != self.last_turn:
                self.first_turn = turn if self.first_turn is None else self.first_turn
                self.turns, self.last_turn = self.turns + 1, turn
        if edit != DELETE:
            line = f"{new_role or role}:{text or ''}"
            self.repaired.update(("\n" + line if self.kept else line).encode())
            self.kept += 1

    def row(self, conv_id: str) -> tuple:
        gaps = int(self.last_turn - self.first_turn) + 1 - self.turns if self.turns else 0
        return (conv_id, gaps, *(self.faults[f] for f in (BLANK, DUPLICATE, TRUNCATED)), self.illegal, self.cost,
                "".join(self.edits), self.repaired.hexdigest())


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """What repair_conversations finds and does, one row for each distinct conv_id of conversations.

    Columns: conv_id; gaps, the missing numbers between the first and last turn; blank, duplicate and
    truncated, the turns with these faults; illegal, the neighbours whose roles cannot follow each
    other; cost of all edits; audit, their initials in order; repaired_sha256, over the lines role:text
    of the repaired conversation. One without turns has zeros and an empty audit. A conversation passes
    through one task turn by turn, as a digest needs its bytes in order.
    """
    def audit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        of = Audit()
        for batch in batches:
            out = []
            for conv_id, last, *edit in batch.itertuples(index=False):
                of.add(*edit)
                if last:
                    out.append(of.row(conv_id))
                    of = Audit()
            yield pd.DataFrame(out, columns=[part.split()[0] for part in AUDIT.split(", ")])

    last = F.lead("block").over(Window.partitionBy("conv_id").orderBy("block", "step")).isNull()
    as_text = F.coalesce(F.col("conv_id").cast("string"), F.lit("")).alias("key")
    found = (repair_conversations(turns).withColumn("last", last)
             .select(as_text, "last", "edit", "fault", F.col("turn").cast("double"), "role", "text", "new_role")
             .mapInPandas(audit, AUDIT).withColumnRenamed("conv_id", "key"))
    counts = [F.coalesce(name, F.lit(0)).cast("long").alias(name)
              for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    return (conversations.select("conv_id").distinct().withColumn("key", as_text).join(found, "key", "left")
            .select("conv_id", *counts, F.coalesce("audit", F.lit("")).alias("audit"),
                    F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256")))
