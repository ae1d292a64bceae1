"""Cheapest repairs against trying every edit; all conversations are made up for the test."""

import hashlib
import itertools
import random
import re

from locusframe.llm.conversation_repair import (
    CLOSING,
    INSERT,
    NOTHING,
    Joined,
    Passage,
    conversation_hashes,
    lightest_repairs,
    repair_conversations,
)

SCHEMA = "conv_id long, turn long, role string, text string, audit int"


def faults(rows):
    """First fault of each of a conversation's (role, text), in order."""
    seen, out = set(), []
    for role, text in rows:
        visible = text.strip(" \t\n\x0b\x0c\r")
        out.append("blank" if not visible else "duplicate" if (role, text) in seen else "truncated" if visible[-1] not in ".!?" else "")
        seen.add((role, text))
    return out


def cheapest(rows):
    """(cost, audit, repaired rows) by trying all edits, with up to two insertions in each place."""
    found = faults(rows)
    inserts = [tuple(("I", 5, (role, "")) for role in some) for n in range(3) for some in itertools.product(["user", "assistant"], repeat=n)]
    choices = []
    for (role, text), fault in zip(rows, found):
        more = 5 * (fault == "truncated")
        edits = [("D", 2, None)]
        if fault not in ("blank", "duplicate"):
            edits += [("K", more, (role, text)), ("R", 1 + more, ("user", text)), ("R", 1 + more, ("assistant", text))]
        choices += [inserts[:3], [(e,) for e in edits]]
    best = None
    for some in itertools.product(*choices, inserts):
        edits = [e for part in some for e in part]
        left = [row for _, _, row in edits if row]
        if re.fullmatch("(s?(ua)+)?", "".join(role[:1] or "?" for role, _ in left)):
            best = min(best or (99, "", []), (sum(e[1] for e in edits), "".join(e[0] for e in edits), left), key=lambda b: b[:2])
    return best


def made_up(draw, count):
    roles, texts = ["user", "assistant", "system", "tool"], ["Yes.", "No!", "and so", " \n", "Why?"]
    return [(draw.choices(roles, [5, 5, 1, 1])[0], draw.choice(texts)) for _ in range(count)]


def test_repairs_match_trying_every_edit(spark):
    draw = random.Random(4)
    conversations = [sorted(made_up(draw, draw.randrange(1, 5))) for _ in range(40)]
    rows = [(i, turn * 2, role, text, 0) for i, rows in enumerate(conversations) for turn, (role, text) in enumerate(rows)]
    draw.shuffle(rows)
    summary, repaired = repair_conversations(spark.createDataFrame(rows, SCHEMA))
    hashes = {r.conv_id: r.sha256 for r in conversation_hashes(repaired).collect()}
    assert summary.count() == len(conversations)
    for r in summary.collect():
        turns = conversations[r.conv_id]
        cost, audit, left = cheapest(turns)
        assert (r.cost, r.audit) == (cost, audit), turns
        found = faults(turns)
        assert (r.blank, r.duplicate, r.truncated) == tuple(map(found.count, ["blank", "duplicate", "truncated"]))
        assert r.gaps == len(turns) - 1
        assert r.illegal == sum(a[0][0] + b[0][0] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
        text = "\n".join(f"{role}:{text}" for role, text in left)
        assert hashes.get(r.conv_id) == (hashlib.sha256(text.encode()).hexdigest() if left else None)


def test_passages_join_to_the_repair_of_the_whole():
    draw = random.Random(5)
    for _ in range(150):
        rows = made_up(draw, draw.randrange(2, 30))
        found = faults(rows)
        joined, whole, passage = Joined(1), Passage(1, True), Passage(1, True)
        for number, ((role, text), fault) in enumerate(zip(rows, found)):
            turn = number // 2, role, text, draw.choice([1, 1, 1, 3]), fault == "duplicate", fault == "blank", fault == "truncated"
            whole.add(*turn)
            if passage.turns and draw.random() < 0.3:
                joined.add(number, passage.row())
                passage = Passage(1, False)
            passage.add(*turn)
        joined.add(len(rows), passage.row())
        *_, total = joined.rows()
        ends = {s: (c + INSERT * len(CLOSING[s]), a + "I" * len(CLOSING[s])) for s, (c, a) in lightest_repairs(whole.turns, NOTHING).items()}
        assert (total["whole"]["cost"], total["audit"]) == min(ends.values())
        alone = Joined(1)
        alone.add(0, whole.row())
        *_, once = alone.rows()
        assert total["whole"] == once["whole"]


def test_odd_rows(spark):
    odd = [(None, 1, "user", "No id.", 0), (None, 2, "assistant", "Right.", 0), (1, None, "user", "Hm.", 0), (1, 5, "assistant", "Yes.", 0)]
    odd += [(2, None, None, None, 0), (3, 1, "user", "Same.", 0), (3, 1, "user", "Same.", 0), (3, 1, "assistant", "x" * 100_000 + ".", 0)]
    summary, repaired = repair_conversations(spark.createDataFrame(odd, SCHEMA))
    got = {r.conv_id: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit) for r in summary.collect()}
    assert got == {None: (0, 0, 0, 0, 0, 0, "KK"), 1: (0, 0, 0, 0, 0, 0, "KK"), 2: (0, 1, 0, 0, 0, 2, "D"), 3: (0, 0, 1, 0, 1, 4, "RRD")}
    assert {(r.conv_id, r.position, r.role) for r in repaired.collect()} >= {(None, 1, "user"), (None, 2, "assistant"), (1, 1, "user")}
    empty, none = repair_conversations(spark.createDataFrame([], SCHEMA))
    assert empty.count() == none.count() == 0
