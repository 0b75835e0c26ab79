"""Repaired conversations against a search through all edits."""

from __future__ import annotations

import hashlib
import re
from functools import cache

from hypothesis import given, settings
from hypothesis import strategies as st

from rootscope.llm import repair
from rootscope.llm.repair import Lattice, block_costs, repair_report

REGULAR = re.compile(r"(s?(ua)+)?")


def cheapest(turns):
    """(cost, edits) over (initial, fault) turns; at most two turns are ever inserted in a row."""
    @cache
    def best(at, said, inserted):
        options = [(0, "")] if at == len(turns) and REGULAR.fullmatch(said) else []
        add = lambda cost, edit, rest: options.append((cost + rest[0], edit + rest[1])) if rest else None
        short = lambda text: text if len(text) < 3 else text[-2:] if text[-2:] == "ua" else "ua" + text[-1]
        for role in "ua" if inserted < 2 else "":
            if re.fullmatch(r"s?(ua)*u?", said + role):
                add(3, "I", best(at, short(said + role), inserted + 1))
        if at < len(turns):
            initial, fault = turns[at]
            add(4, "D", best(at + 1, said, 0))
            if fault not in "bd":
                more = 3 * (fault == "t")
                for cost, edit, role in ((0, "K", initial), (3, "R", "u"), (3, "R", "a")):
                    if role in "sua" and re.fullmatch(r"s?(ua)*u?", said + role):
                        add(cost + more, edit, best(at + 1, short(said + role), 0))
        return min(options, default=None)

    return best(0, "", 0)


TURNS = st.lists(st.tuples(st.sampled_from("sua-"), st.sampled_from("bdt---")), max_size=9)


def edits_cost(turns, edits):
    at, cost = iter(turns), 0
    for edit in edits:
        cost += repair.COSTS[edit] + (3 if edit != "I" and next(at)[1] == "t" and edit != "D" else 0)
    return cost


@given(TURNS)
@settings(max_examples=400, deadline=None)
def test_auction_finds_the_first_of_the_cheapest_repairs(turns):
    lattice = Lattice("".join(i for i, _ in turns), "".join(f for _, f in turns))
    assert (lattice.settle(0), lattice.first_path(0)[0]) == cheapest(tuple(turns))


@given(TURNS, st.integers(1, 8))
@settings(max_examples=200, deadline=None)
def test_costs_of_two_blocks_add_up(turns, cut):
    halves = [turns[:cut], turns[cut:]]
    if all(halves):
        one, two = (block_costs("".join(i for i, _ in h), "".join(f for _, f in h)) for h in halves)
        paths = (one[q] + two[4 * q + r] + repair.LAST_COSTS[r] for q in range(4) for r in range(4))
        assert min(paths) == cheapest(tuple(turns))[0]


def plain_report(turns):
    """The report on the (turn, role, text) rows of one conversation."""
    turns = sorted(turns, key=lambda row: (row[0] is not None, row[0] or 0, row[1]))
    seen, marked = set(), []
    for _, role, text in turns:
        body = text.strip(" \t\n\v\f\r")
        fault = "b" if not body else "d" if (role, text) in seen else "-" if body[-1] in ".!?" else "t"
        seen.add((role, text))
        marked.append((role[:1] if role[:1] in ("s", "u", "a") else "-", fault))
    cost, audit = cheapest(tuple(marked))
    lines, rows, said = [], iter(turns), ""
    for edit in audit:
        turn = next(rows) if edit != "I" else None
        if edit != "D":
            role = turn[1] if edit == "K" else "assistant" if said[-1:] == "u" else "user"
            said += role[0]
            lines.append(f"{role}:{turn[2] if turn else ''}")
    assert REGULAR.fullmatch(said)
    numbers = {t for t, _, _ in turns if t is not None}
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    faults = [sum(f == kind for _, f in marked) for kind in "bdt"]
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *faults, illegal, cost, audit,
            hashlib.sha256("\n".join(lines).encode()).hexdigest())


def test_report_equals_plain_search(spark):
    # Made-up chats with every fault, one of them several blocks long.
    texts = ["Yes.", "No", " \t", "", "Why?", "So it is!\n", "and then"]
    roles = ["user", "assistant", "system", "tool", ""]
    chats = {c: [(t * (1 + c % 2) if (t + c) % 11 else None, roles[(t * t + c) % (2 + c % 4)], f"{texts[(3 * t + c) % 7]}" if (t + c) % 3 else f"{t}.")
                 for t in range(c)] for c in [*range(1, 12), 5 * repair.BLOCK_TURNS // 2]}
    chats[None] = [(1, "assistant", "Hello."), (0, "user", "Hi.")]
    for of in chats.values():  # equal turns and roles stand in no order that this test knows
        of[:] = {(turn, role): (turn, role, text) for turn, role, text in of}.values()
    rows = [(c, *turn, 0) for c, of in chats.items() for turn in of]
    frame = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, row int")
    asked = spark.createDataFrame([(c,) for c in [*chats, *chats, -5]], "conv_id long")
    found = {r.conv_id: tuple(r)[1:] for r in repair_report(frame, asked).collect()}
    nothing = (0,) * 6 + ("", hashlib.sha256(b"").hexdigest())
    assert found == {c: plain_report(of) for c, of in chats.items()} | {-5: nothing}
    assert repair_report(frame.limit(0), asked.limit(0)).count() == 0
