"""Repair of conversations: the cheapest edits after which user and assistant take turns.

A repaired conversation may start with one system turn and then alternates
between user and assistant, ending with the assistant.  A turn can be kept,
given to the other role or deleted, and empty turns can be inserted.  The
cheapest repair is a lightest derivation: what each turn can become and how far
the conversation has been repaired are items, taken from an agenda by cost and
then by their audit (the initials of the edits), until the goals are final.

Conversations are cut into passages of a bounded size, so that a very long one is
repaired by many tasks.  A passage tells the cheapest way from each state that a
conversation can be in before it to each state after it; joining these is quick.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from locusframe.llm.common import map_arrow, stored

KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 1, 2, 5, 5
ROLES = {"s": "system", "u": "user", "a": "assistant"}
#: States of a conversation: nothing yet, or the initial of the last turn's role.  What may follow each.
NOTHING = ""
FOLLOWS = {NOTHING: "su", "s": "u", "u": "a", "a": "u"}
#: Turns to add where a conversation ends, so that the assistant has the last word.
CLOSING = {NOTHING: "", "a": "", "u": "a", "s": "ua"}
#: Most turns and characters in a passage; a longer turn is a passage of its own.
PASSAGE_TURNS, PASSAGE_CHARS = 512, 4_000_000


@dataclass(slots=True)
class Turn:
    """A turn and how often it is repeated at once; ``lost`` turns are blank or were said before."""

    role: str
    lost: bool
    truncated: bool
    copies: int = 1

    def choices(self) -> dict[str, tuple[int, str]]:
        """Cost and edit for each role initial that the turn can have afterwards; none when it is deleted."""
        out = {"": (DELETE, "D")}
        if not self.lost:
            more = TRUNCATED * self.truncated
            out |= {initial: (REROLE + more, "R") for initial in "ua"}
            if self.role[:1] in ROLES:
                out[self.role[:1]] = KEEP + more, "K"
        return out


def lightest_repairs(turns: list[Turn], start: str) -> dict[str, tuple[int, str]]:
    """Cost and audit of the cheapest repair of ``turns`` from state ``start`` to each state after the last turn.

    Items are ``(i, "turn", initial)``, turn ``i`` made into that role, and
    ``(i, "done", state, inserted)``, the first ``i`` turns repaired.  A turn item
    weighs its cost alone, so whatever follows from an item weighs more than it,
    and the first derivation of an item that leaves the agenda is its lightest.
    """
    choices = [turn.choices() for turn in turns]
    agenda = [(cost, "", (i, "turn", initial)) for i, found in enumerate(choices) for initial, (cost, _) in found.items()]
    agenda.append((0, "", (0, "done", start, False)))
    agenda.sort()
    final = {}

    def step(i: int, state: str, inserted: bool, initial: str) -> None:
        if initial and initial not in FOLLOWS[state]:
            return
        cost, audit = final[i, "done", state, inserted]
        more, edit = choices[i][initial]
        again = turns[i].copies - 1  # repeats of a turn have been said before
        item = (i + 1, "done", initial or state, False)
        if item not in final:
            heappush(agenda, (cost + more + DELETE * again, audit + edit + "D" * again, item))

    while agenda:
        cost, audit, item = heappop(agenda)
        if item in final:
            continue
        final[item] = cost, audit
        i, kind, which, *flag = item
        if kind == "turn":
            for state in FOLLOWS:
                for inserted in (False, True):
                    if (i, "done", state, inserted) in final:
                        step(i, state, inserted, which)
        elif i < len(turns):
            for initial in choices[i]:
                if (i, "turn", initial) in final:
                    step(i, which, *flag, initial)
            for initial in FOLLOWS[which].replace("s", ""):
                if (i, "done", initial, True) not in final:
                    heappush(agenda, (cost + INSERT, audit + "I", (i, "done", initial, True)))
    return {state: final[goal] for state in FOLLOWS if (goal := (len(turns), "done", state, False)) in final}


def repaired_roles(audit: str, roles: Iterable[str], state: str) -> Iterator[tuple[int | None, str]]:
    """Index and role of each turn that an audit leaves; inserted turns have no index."""
    roles = enumerate(roles)
    for edit in audit:
        at, role = (None, "") if edit == "I" else next(roles)
        if edit == "D":
            continue
        if edit != "K":
            role = ROLES[FOLLOWS[state][-1]]
        state = role[0]
        yield at, role


@dataclass(slots=True)
class Passage:
    """Consecutive turns of a conversation, with what is counted in them."""

    conversation: int | None
    first: bool  # certainly the first of its conversation
    turns: list[Turn] = field(default_factory=list)
    texts: list[str] = field(default_factory=list)
    numbers: list[int | None] = field(default_factory=list)
    chars: int = 0
    blank: int = 0
    duplicate: int = 0

    def add(self, number: int | None, role: str, text: str, copies: int, seen: bool, blank: bool, truncated: bool) -> None:
        lost = blank or seen
        self.blank += copies * blank
        self.duplicate += 0 if blank else copies - (not seen)
        self.turns.append(Turn(role, lost, truncated and not lost, copies))
        self.texts.append(text)
        self.numbers.append(number)
        self.chars += len(text)

    def full(self) -> bool:
        return len(self.turns) >= PASSAGE_TURNS or self.chars >= PASSAGE_CHARS

    def row(self) -> dict:
        initials = [t.role[:1] for t in self.turns]
        known = [n for n in self.numbers if n is not None]
        found = {s: lightest_repairs(self.turns, s) for s in ([NOTHING] if self.first else FOLLOWS)}
        return {
            "conv_id": self.conversation,
            "ways": [{"before": s, "after": e, "cost": c, "audit": a} for s, ends in found.items() for e, (c, a) in ends.items()],
            "first_initial": initials[0],
            "last_initial": initials[-1],
            "first_turn": known[0] if known else None,
            "last_turn": known[-1] if known else None,
            "turns": len(set(known)),
            "blank": self.blank,
            "duplicate": self.duplicate,
            "truncated": sum(t.truncated for t in self.turns),
            "illegal": sum(map(clash, initials, initials[1:])) + sum((t.copies - 1) * clash(i, i) for t, i in zip(self.turns, initials)),
            "roles": [t.role for t in self.turns],
            "texts": self.texts,
            "copies": [t.copies for t in self.turns],
        }


def clash(before: str, after: str) -> bool:
    """True where two neighbouring roles don't follow one another in a legal conversation."""
    return before + after not in ("su", "ua", "au")


_COUNTS = {"blank": pa.int64(), "duplicate": pa.int64(), "truncated": pa.int64(), "illegal": pa.int64()}
_WAY = pa.struct({"before": pa.string(), "after": pa.string(), "cost": pa.int64(), "audit": pa.string()})
_PASSAGE = pa.schema(
    {"conv_id": pa.int64(), "ways": pa.list_(_WAY), "first_initial": pa.string(), "last_initial": pa.string()}
    | {"first_turn": pa.int64(), "last_turn": pa.int64(), "turns": pa.int64()}
    | _COUNTS
    | {"roles": pa.list_(pa.string()), "texts": pa.list_(pa.string()), "copies": pa.list_(pa.int64())}
)
_PASSAGE_SQL = (
    "conv_id long, ways array<struct<before:string,after:string,cost:long,audit:string>>, first_initial string, last_initial string, "
    "first_turn long, last_turn long, turns long, blank long, duplicate long, truncated long, illegal long, "
    "roles array<string>, texts array<string>, copies array<long>"
)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Passages of sorted turns; a task's first rows may go on with a conversation of the task before."""
    done, chars, passage = [], 0, None
    for conversation, *turn in _rows(batches):
        if passage is None or passage.conversation != conversation or passage.full():
            first = passage is not None and passage.conversation != conversation
            if passage is not None:
                done.append(passage.row())
                chars += passage.chars
            passage = Passage(conversation, first)
            if len(done) >= PASSAGE_TURNS or chars >= PASSAGE_CHARS:
                yield pa.RecordBatch.from_pylist(done, _PASSAGE)
                done, chars = [], 0
        passage.add(*turn)
    if passage is not None:
        yield pa.RecordBatch.from_pylist([*done, passage.row()], _PASSAGE)


@dataclass(slots=True)
class Joined:
    """A conversation's passages in order, with the cheapest way to each state after the last of them."""

    conversation: int | None
    best: dict[str, tuple[int, int]] = field(default_factory=lambda: {NOTHING: (0, 0)})
    back: list[dict[str, dict]] = field(default_factory=list)
    places: list[int] = field(default_factory=list)
    counts: dict[str, int] = field(default_factory=lambda: dict.fromkeys(_COUNTS, 0))
    gap_turns: int = 0
    first_turn: int | None = None
    last_turn: int | None = None
    last_initial: str | None = None

    def add(self, place: int, row: dict) -> None:
        """Audits of one passage differ before they end, so their order settles ties without the texts before them."""
        rank = {a: i for i, a in enumerate(sorted({w["audit"] for w in row["ways"]}))}
        found = {}
        for way in row["ways"]:
            if way["before"] in self.best:
                cost, order = self.best[way["before"]]
                weight = (cost + way["cost"], order, rank[way["audit"]])
                if way["after"] not in found or weight < found[way["after"]][0]:
                    found[way["after"]] = weight, way
        order = {w: i for i, w in enumerate(sorted({weight[1:] for weight, _ in found.values()}))}
        self.best = {state: (weight[0], order[weight[1:]]) for state, (weight, _) in found.items()}
        self.back.append({state: way for state, (_, way) in found.items()})
        self.places.append(place)
        for name in self.counts:
            self.counts[name] += row[name]
        if self.last_initial is not None:
            self.counts["illegal"] += clash(self.last_initial, row["first_initial"])
        self.last_initial = row["last_initial"]
        if row["turns"]:
            self.gap_turns += row["turns"] - (row["first_turn"] == self.last_turn)
            self.first_turn = row["first_turn"] if self.first_turn is None else self.first_turn
            self.last_turn = row["last_turn"]

    def rows(self) -> Iterator[dict]:
        """The way chosen for each passage; the last one carries what is known of the whole conversation."""
        ends = {s: (cost + INSERT * len(CLOSING[s]), order) for s, (cost, order) in self.best.items()}
        state = min(ends, key=ends.get)
        cost, closing, ways = ends[state][0], "I" * len(CLOSING[state]), []
        for step in reversed(self.back):
            ways.append(step[state])
            state = ways[-1]["before"]
        ways.reverse()
        before = 0
        for place, way in zip(self.places, ways):
            audit = way["audit"] + (closing if place == self.places[-1] else "")
            yield {"passage": place, "audit": audit, "state": way["before"], "before": before, "whole": None}
            before += len(audit) - audit.count("D")
        gaps = 0 if self.first_turn is None else self.last_turn - self.first_turn + 1 - self.gap_turns
        whole = {"conv_id": self.conversation, "gaps": gaps, **self.counts, "cost": cost}
        yield {"passage": None, "audit": "".join(w["audit"] for w in ways) + closing, "state": None, "before": before, "whole": whole}


_WHOLE = pa.struct({"conv_id": pa.int64(), "gaps": pa.int64()} | _COUNTS | {"cost": pa.int64()})
_CHOICE = pa.schema({"passage": pa.int64(), "audit": pa.string(), "state": pa.string(), "before": pa.int64(), "whole": _WHOLE})
_CHOICE_SQL = (
    "passage long, audit string, state string, before long, "
    "whole struct<conv_id:long,gaps:long,blank:long,duplicate:long,truncated:long,illegal:long,cost:long>"
)


def _choices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    joined, done = None, []
    for batch in batches:
        for row in batch.to_pylist():
            if joined is None or joined.conversation != row["conv_id"]:
                done += joined.rows() if joined is not None else ()
                joined = Joined(row["conv_id"])
                if len(done) >= PASSAGE_TURNS:
                    yield pa.RecordBatch.from_pylist(done, _CHOICE)
                    done = []
            joined.add(row["passage"], row)
    if joined is not None:
        yield pa.RecordBatch.from_pylist([*done, *joined.rows()], _CHOICE)


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The turns that the chosen audits leave, passage by passage."""
    names = ["conv_id", "position", "role", "text"]
    for conversation, roles, texts, copies, audit, state, before in _rows(batches):
        places = [i for i, n in enumerate(copies) for _ in range(n)]
        kept = [*repaired_roles(audit, (roles[i] for i in places), state)]
        own = ["" if at is None or not texts else texts[places[at]] for at, _ in kept]
        positions = range(before + 1, before + 1 + len(kept))
        columns = [[conversation] * len(kept), [*positions], [role for _, role in kept], own]
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.string()]
        yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], names)


def repair_conversations(
    rows: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> tuple[DataFrame, DataFrame]:
    """``(summary, repaired)`` of the conversations in ``rows``.

    ``summary`` has one row for each conversation: ``conv_id``; ``gaps``, turn
    numbers missing between the least and the greatest; the number of turns whose
    first fault is to be ``blank``, a ``duplicate`` (role and text were there
    before) or ``truncated`` (the last visible character is none of ``.!?``);
    ``illegal``, neighbours whose roles don't follow one another; ``cost`` and
    ``audit`` of the cheapest repair.  ``repaired`` has its turns: ``conv_id,
    position`` (from 1), ``role, text``; a conversation of which nothing is left
    has none.

    Keeping a turn costs 0, giving it to user or assistant 1, deleting it 2, an
    empty turn 5, and each truncated turn that stays 5 more.  Blank turns and
    duplicates have to go.  The audit spells the edits in order as K, R, D and I;
    of equally cheap repairs the one with the least audit is taken.

    Turns are ordered by number, null first, then by role and text, so repeated
    rows stand side by side.  Null roles and texts are empty; an empty or unknown
    role can't be kept.  Rows without ``conv_id`` are one conversation.  Other
    columns are not read.
    """
    turns = rows.select(
        F.col(conv_id).cast("long").alias("conv_id"),
        F.col(turn).cast("long").alias("turn"),
        F.coalesce(F.col(role).cast("string"), F.lit("")).alias("role"),
        F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"),
    )
    runs = turns.groupBy("conv_id", "turn", "role", "text").agg(F.count(F.lit(1)).alias("copies"))
    runs = runs.withColumn("key", F.md5("text")).withColumn("when", F.struct(F.col("turn").isNotNull().alias("known"), F.col("turn").alias("turn")))
    again = runs.groupBy("conv_id", "role", "key").agg(F.min("when").alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    again = again.select(F.col("conv_id").alias("_id"), F.col("role").alias("_role"), F.col("key").alias("_key"), "first")
    same = F.col("conv_id").eqNullSafe(F.col("_id")) & (F.col("role") == F.col("_role")) & (F.col("key") == F.col("_key"))
    last = F.right(F.rtrim("text", F.lit(" \t\n\x0b\x0c\r")), F.lit(1))
    marked = runs.join(again, same, "left").select(
        "conv_id",
        "turn",
        "role",
        "text",
        "copies",
        F.coalesce(F.col("when") > F.col("first"), F.lit(False)).alias("seen"),
        (last == "").alias("blank"),
        (~last.isin(*".!?")).alias("truncated"),
    )
    order = ["conv_id", "turn", "role", "text"]
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = marked.repartitionByRange(parts, *order).sortWithinPartitions(*order)
    passages = map_arrow(ordered, _passages, _PASSAGE_SQL).withColumn("passage", F.monotonically_increasing_id())
    passages = stored(passages, "passages")

    ways = passages.drop("roles", "texts", "copies").repartition("conv_id").sortWithinPartitions("conv_id", "passage")
    choices = stored(map_arrow(ways, _choices, _CHOICE_SQL), "repairs")
    summary = choices.filter("passage is null").select("whole.*", "audit")
    chosen = passages.join(choices.drop("whole"), "passage").select("conv_id", "roles", "texts", "copies", "audit", "state", "before")
    return summary, map_arrow(chosen, _repaired, "conv_id long, position long, role string, text string")


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    done, now, digest = [], None, None
    for conversation, role, text in _rows(batches):
        if digest is None or conversation != now:
            if digest is not None:
                done.append((now, digest.hexdigest()))
            now, digest = conversation, hashlib.sha256()
        else:
            digest.update(b"\n")
        digest.update(f"{role}:{text}".encode())
    if digest is not None:
        done.append((now, digest.hexdigest()))
    ids, digests = zip(*done) if done else ((), ())
    yield pa.record_batch([pa.array(ids, pa.int64()), pa.array(digests, pa.string())], ["conv_id", "sha256"])


def conversation_hashes(repaired: DataFrame) -> DataFrame:
    """``(conv_id, sha256)`` of each conversation written as lines ``role:text``.

    A hash runs over its text in order, so a conversation's turns pass through
    one task; they are not held there.
    """
    turns = repaired.repartition("conv_id").sortWithinPartitions("conv_id", "position").select("conv_id", "role", "text")
    return map_arrow(turns, _hashed, "conv_id long, sha256 string")
