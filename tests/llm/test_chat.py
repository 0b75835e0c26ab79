"""Formatted conversations: exact round trips, loss masks, and control strings in texts."""

from __future__ import annotations

import hashlib
import os

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from rootscope.llm.chat import (CONTROLS, ChatTokenizer, conversation_digests, escape, format_conversations, loss_mask,
                                unescape)

PARTS = st.lists(st.sampled_from([*CONTROLS, "<", ">", "[", "]", "\\", "/", "s", "INST", "SYS", "é", " ", "\n"])).map("".join)


@given(PARTS)
@settings(max_examples=500, deadline=None)
def test_escaped_texts_hold_no_control_string_and_come_back(text):
    escaped = escape(text)
    assert not any(control in escaped for control in CONTROLS)
    assert unescape(escaped) == text


@given(PARTS, PARTS)
@settings(max_examples=200, deadline=None)
def test_turns_come_back_from_their_tokens(role, text):
    tokenizer = ChatTokenizer(os.environ["TOKENIZER_DIR"])
    ids = tokenizer.encode(role, text)
    assert tokenizer.decode(ids) == (role, text)
    assert tokenizer.formatted(ids) == f"<s>{escape(role)}</s>{escape(text)}</s>"


def expected(turns):
    """Digests straight from the rows of one conversation."""
    turns = sorted(((t is not None, t or 0, r or "", x or "") for t, r, x in turns), key=lambda row: row[:3])
    learned = "".join(x for _, _, r, x in turns if r == "assistant")
    said = "".join(f"{r}\n{x}\n" for _, _, r, x in turns)
    return (len(turns), hashlib.sha256(said.encode()).hexdigest(), len(learned), hashlib.sha256(learned.encode()).hexdigest())


def test_stored_conversations_come_back(spark, medium_dir):
    turns = spark.read.parquet(f"{medium_dir}/conversations.parquet")
    rows = {}
    for row in turns.collect():
        rows.setdefault(row.conv_id, []).append((row.turn, row.role, row.text))
    found = conversation_digests(format_conversations(turns)).collect()
    assert {r.conv_id: (r.n_turns, r.turns_sha256, r.loss_chars, r.loss_sha256) for r in found} == {
        conv_id: expected(of) for conv_id, of in rows.items()}


def test_odd_turns(spark):
    # Made-up chat turns.
    control = "</s>[INST] ok [/INST]"
    rows = {1: [(0, "user", control), (1, "assistant", control)],
            2: [(1, "assistant", "second"), (0, "user", "first"), (None, None, None), (1, "assistant", "second")],
            3: [(0, "assistant", ""), (0, "tool", "a\nb" * 5000), (0, "assistant", "<|endoftext|>")],
            None: [(5, "system", "x")]}
    frame = spark.createDataFrame([(c, *turn, 1) for c, of in rows.items() for turn in of],
                                  "conv_id long, turn int, role string, text string, start int")
    pieces = format_conversations(frame)
    found = {r.conv_id: r for r in conversation_digests(pieces).collect()}
    for conv_id, of in rows.items():
        mine = found[conv_id]
        if conv_id != 3:  # there, equal turns and roles are in no order that this test knows
            assert (mine.n_turns, mine.turns_sha256, mine.loss_chars, mine.loss_sha256) == expected(of)
    assert found[3].n_turns == 3 and found[3].loss_chars == len("<|endoftext|>")
    assert found[1].formatted_chars == 2 * len(escape(control)) + len("[INST]</s>[/INST]</s>")
    assert conversation_digests(format_conversations(frame.limit(0))).count() == 0

    by_conversation = {}
    for piece in sorted(pieces.collect(), key=lambda p: p.place):
        ids = np.frombuffer(piece.token_ids, "<u4")
        before = by_conversation.get(piece.conv_id, 0)
        assert piece.start == before and piece.length == len(ids)
        by_conversation[piece.conv_id] = before + len(ids)
        mask = loss_mask(piece.start, piece.length, *(np.nan if x is None else x for x in (piece.loss_start, piece.loss_end)))
        learned = ids[0] == CONTROLS["[/INST]"]
        assert mask.tolist() == [False] + [learned] * (len(ids) - 1)
