"""Repairing the structure of conversations at the lowest cost.

A conversation should be an optional system message, then messages of user and
assistant in turn, or nothing at all. Messages are kept, given another role or
deleted, and empty ones inserted. Each list of edits has a weight, one large
integer: the cost in its high digits, then one digit for the letter of each
edit, filled up with zeros. The smallest weight is the cheapest repair and, of
equally cheap ones, the one whose letters come first.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canvass.llm.common import stored

#: What each edit costs. A truncated message that is not deleted adds TRUNCATED.
COST = {"Delete": 2, "Insert": 5, "Keep": 0, "Rerole": 1}
TRUNCATED = 5
#: The digit of each edit's initial, in alphabetical order; zero comes after the last edit.
DIGIT = {edit[0]: digit for digit, edit in enumerate(sorted(COST), 1)}
BITS = 3
#: States of a conversation by its last message: none, system, user, assistant. Messages lead from one to the next.
NEXT = {"s": {0: 1}, "u": {0: 2, 1: 2, 3: 2}, "a": {2: 3}}
COMPLETE = (0, 3)
LEGAL = {"su", "ua", "au"}
PRINTED = r"[^\x20\x09-\x0D]"


def cheapest_edits(initials: str, faults: str) -> tuple[int, str]:
    """Cost and edit letters of the best repair of messages with these role initials and faults.

    A fault is one letter: b for blank, d for duplicate, t for truncated, or a
    hyphen. Blank and duplicate messages must go. The best repair of each tail
    of the conversation follows from that of the next shorter tail.
    """
    # Deleting everything costs 2 a message, so no more inserts than this can pay.
    width = len(initials) + COST["Delete"] * len(initials) // COST["Insert"] + 4
    high, top = BITS * width, BITS * (width - 1)
    letters = (1 << high) - 1

    def first(letter: str, cost: int, rest: int) -> int:
        """The weight of `rest` with one more edit before it."""
        return (rest >> high) + cost << high | DIGIT[letter] << top | (rest & letters) >> BITS

    def with_inserts(best: dict[int, int]) -> dict[int, int]:
        for _ in range(2):
            for role in "ua":
                for state, after in NEXT[role].items():
                    if after in best:
                        weight = first("I", COST["Insert"], best[after])
                        best[state] = min(weight, best.get(state, weight))
        return best

    best = with_inserts({state: 0 for state in COMPLETE})
    for initial, fault in zip(reversed(initials), reversed(faults)):
        found = {state: [first("D", COST["Delete"], rest)] for state, rest in best.items()}
        if fault not in "bd":
            more = TRUNCATED if fault == "t" else 0
            edits = [("K", initial, COST["Keep"]), ("R", "u", COST["Rerole"]), ("R", "a", COST["Rerole"])]
            for letter, role, cost in edits:
                for state, after in NEXT.get(role, {}).items():
                    if after in best:
                        found.setdefault(state, []).append(first(letter, cost + more, best[after]))
        best = with_inserts({state: min(weights) for state, weights in found.items()})
    names = {str(digit): letter for letter, digit in DIGIT.items()}
    digits = f"{best[0] & letters:o}".zfill(width).rstrip("0")
    return best[0] >> high, "".join(map(names.get, digits))


def repaired_roles(roles: list[str], audit: str) -> Iterator[tuple[int | None, str]]:
    """The messages after the edits `audit`: the place of each in `roles`, None if inserted, and its role."""
    place, last = 0, ""
    for letter in audit:
        if letter != "D":
            role = roles[place] if letter == "K" else "assistant" if last == "u" else "user"
            last = role[0]
            yield (None if letter == "I" else place), role
        place += letter != "I"


SUMMARY = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
PLAN = f"conv_id {{id}}, place long, message long, role string, {', '.join(f'{c} long' for c in SUMMARY)}, audit string"


def _solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For mapInArrow over messages in order: a row per conversation with its summary, and one per repaired message."""
    conversation, begun = None, False
    turns, roles, messages, faults, seen = [], [], [], [], set()

    def finished() -> list[tuple]:
        known = {t for t in turns if t is not None}
        gaps = max(known) - min(known) + 1 - len(known) if known else 0
        initials = "".join(r[:1] or " " for r in roles)
        illegal = sum(a + b not in LEGAL for a, b in zip(initials, initials[1:]))
        cost, audit = cheapest_edits(initials, "".join(faults))
        summary = (gaps, *(faults.count(f) for f in "bdt"), illegal, cost, audit)
        rows = [(conversation, None, None, None, *summary)]
        for place, (at, role) in enumerate(repaired_roles(roles, audit)):
            rows.append((conversation, place, None if at is None else messages[at], role, *[None] * 7))
        return rows

    kinds = [pa.int64(), pa.int64(), pa.string(), *[pa.int64()] * 6, pa.string()]
    names = ["conv_id", "place", "message", "role", *SUMMARY, "audit"]

    def batch_of(rows: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), [kind, *kinds])], names=names)

    for batch in batches:
        done = []
        for key, turn, role, fault, mark, message in zip(*(c.to_pylist() for c in batch.columns)):
            if not begun or key != conversation:
                done += finished() if begun else []
                conversation, begun = key, True
                turns, roles, messages, faults, seen = [], [], [], [], set()
            turns.append(turn)
            roles.append(role)
            messages.append(message)
            faults.append("d" if fault != "b" and mark in seen else fault)
            seen.add(mark)
        if done:
            yield batch_of(done, batch.schema.field(0).type)
    if begun:
        yield batch_of(finished(), batch.schema.field(0).type)


def repair(conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """A report with one row per conversation, and the repaired messages.

    The report has conv_id, gaps (turn numbers missing between the first and the
    last), the numbers of blank, duplicate and truncated messages, illegal (pairs
    of neighbours whose roles may not follow each other), cost, and audit (the
    initials of the edits). The messages have conv_id, place, role and text.

    Messages are taken by turn, null first, then by role and text. Each counts
    for its first fault: blank text, a role and text seen earlier, or a last
    character other than a full stop, exclamation or question mark. A null text
    is an empty one, a null role a blank one that cannot be kept. Rows with a
    null conv_id form one conversation. Other columns are ignored. Texts never
    meet in one task: a plan is made from narrow rows, then joined to them.
    """
    rows = stored(conversations.select(
        "conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit(" ")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"), F.monotonically_increasing_id().alias("message"),
    ))
    ended = F.regexp_replace("text", r"[\x20\x09-\x0D]+\z", "")
    fault = F.when(ended == "", "b").when(~F.right(ended, F.lit(1)).isin(*".!?"), "t").otherwise("-")
    mark = F.unhex(F.sha2(F.concat_ws("\0", "role", "text"), 256))
    known = rows.select("conv_id", "turn", "role", fault.alias("fault"), mark.alias("mark"), "message")
    ordered = known.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "mark", "message")
    plan = stored(ordered.mapInArrow(_solve, PLAN.format(id=rows.schema["conv_id"].dataType.simpleString())))
    texts = rows.select(F.col("message").alias("of"), "text")
    messages = plan.where("place is not null").join(texts, F.col("message") == F.col("of"), "left").select(
        "conv_id", "place", "role", F.coalesce("text", F.lit("")).alias("text")
    )
    return plan.where("place is null").select("conv_id", *SUMMARY, "audit"), messages


def transcript_digests(messages: DataFrame) -> DataFrame:
    """conv_id and sha256 of each conversation written as lines `role:text`, read message by message."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, state = None, None
        for batch in batches:
            done = []
            for key, line in zip(batch.column(0).to_pylist(), batch.column(1)):
                if state is None or key != conversation:
                    if state:
                        done.append((conversation, state.hexdigest()))
                    conversation, state = key, hashlib.sha256()
                else:
                    state.update(b"\n")
                state.update(line.as_buffer())
            if done:
                yield _pairs(done, batch.schema.field(0).type)
        if state:
            yield _pairs([(conversation, state.hexdigest())], batch.schema.field(0).type)

    line = F.concat_ws(":", "role", "text").cast("binary")
    kind = messages.schema["conv_id"].dataType.simpleString()
    return (
        messages.repartition("conv_id").sortWithinPartitions("conv_id", "place").select("conv_id", line.alias("line"))
        .mapInArrow(digest, f"conv_id {kind}, sha256 string")
    )


def _pairs(rows: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
    keys, values = zip(*rows)
    return pa.RecordBatch.from_arrays([pa.array(keys, kind), pa.array(values, pa.string())], names=["conv_id", "sha256"])
