"""Repair of conversations with lost, empty, repeated or cut-off turns and wrong speakers.

A sound conversation is an optional system turn and then pairs of a user and an assistant turn. The
cheapest edits that make it so come from an alignment of the turns with the alternating string
``uaua...ua``, for every length it may have: keeping a turn is free, giving it to the other speaker costs
1, deleting it 2, inserting an empty one 5, and keeping a cut-off one 5. A rough repair gives a first cost;
lengths that would need more insertions or deletions than that are left out of the table. Of equally cheap
repairs, the one whose audit comes first in the alphabet counts.

Turns are aligned by their speakers and faults alone, a few dozen bytes each. The texts don't meet in one
task; they join the edits by their hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, groupby, islice, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epipanel.llm.common import BLANKS, map_batches
from epipanel.sources.writers import cut_lineage

RETURN_ROLE, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5
SPEAKERS = {"u": "user", "a": "assistant"}
#: More than any repair of a block costs.
NEVER = 1 << 29
#: Turns aligned in one table. A longer conversation is aligned block by block from its end.
BLOCK = 512
#: Edits in one row of a plan.
PART = 100_000

COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
EDITS = T.ArrayType(
    T.StructType(
        [
            T.StructField("position", T.LongType()),
            T.StructField("role", T.StringType()),
            T.StructField("key1", T.LongType()),
            T.StructField("key2", T.LongType()),
        ]
    )
)
ARROW_EDITS = pa.list_(
    pa.struct([("position", pa.int64()), ("role", pa.string()), ("key1", pa.int64()), ("key2", pa.int64())])
)


class Turn(NamedTuple):
    """What the alignment knows of a turn: the initial of its role, whether it must go because it is blank
    or a repeat, and whether it is cut off."""

    initial: str
    useless: bool
    cut_off: bool


class Ending(NamedTuple):
    """The cheapest edits from some turn to the end of a conversation."""

    cost: int
    audit: str


#: Cheapest endings by what is still to come: nothing, an odd number of turns, an even number of at least
#: two, or a system turn and an even number. Past the last turn, all that is to come must be inserted.
NO_TURNS = [Ending(0, ""), Ending(INSERT, "I"), Ending(2 * INSERT, "II"), Ending(NEVER, "")]


def next_speaker(to_come: int) -> str:
    return "a" if to_come % 2 else "u"


def rough_cost(turns: list[Turn]) -> int:
    """What a simple repair costs: from the last turn up, delete the faulty ones and those followed by a
    better fit, and give the others to the speaker who is due."""
    sound = [turn.initial for turn in reversed(turns) if not turn.useless and not turn.cut_off]
    cost, due = DELETE * (len(turns) - len(sound)), "a"
    for initial, following in zip(sound, [*sound[1:], ""]):
        if initial != due and following == due:
            cost += DELETE
            continue
        cost += initial != due
        due = "u" if due == "a" else "a"
    return cost + (INSERT if due == "u" else 0)


def align_block(turns: list[Turn], endings: list[Ending]) -> list[Ending]:
    """The endings from the first of ``turns`` on, given those after the last of them."""
    useful = np.cumsum([0] + [not turn.useless for turn in reversed(turns)])[::-1]
    # Any ending costs no more than the rough repair and two insertions, which change what is to come.
    cheapest = min(ending.cost for ending in endings)
    needless = len(turns) - int(useful[0])
    spare = rough_cost(turns) + endings[2].cost + 2 * INSERT - cheapest - DELETE * needless
    width = int(useful[0]) + spare // INSERT + 4
    plain = np.full((len(turns) + 1, width), NEVER, np.int64)
    with_system = np.full((len(turns) + 1, width), NEVER, np.int64)
    plain[-1, :3] = [ending.cost for ending in endings[:3]]
    with_system[-1, 2] = endings[3].cost
    steps = INSERT * np.arange(width)
    odd = np.arange(width) % 2 == 1
    for i in range(len(turns) - 1, -1, -1):
        turn = turns[i]
        low = max(0, int(useful[i]) - spare // DELETE)
        high = min(width, int(useful[i]) + spare // INSERT + 4)
        band = slice(low, high)
        row = plain[i + 1, band] + DELETE
        if not turn.useless:
            late = CUT_OFF * turn.cut_off
            fits = np.where(odd[band], turn.initial != "a", turn.initial != "u") * RETURN_ROLE + late
            kept = np.full(high - low, NEVER)
            first = max(low, 1)
            kept[first - low :] = plain[i + 1, first - 1 : high - 1]
            row = np.minimum(row, kept + fits)
        plain[i, band] = np.minimum(np.minimum.accumulate(row - steps[band]) + steps[band], NEVER)
        after = with_system[i + 1, band] + DELETE
        if turn.initial == "s" and not turn.useless:
            pairs = ~odd[band] & (np.arange(low, high) >= 2)
            after = np.where(pairs, np.minimum(after, plain[i + 1, band] + CUT_OFF * turn.cut_off), after)
        with_system[i, band] = np.minimum(after, NEVER)

    def audit(to_come: int, system: bool) -> str:
        """The alphabetically first of the cheapest edits when ``to_come`` turns are due."""
        letters, i = [], 0
        while i < len(turns):
            table = with_system if system else plain
            turn, cost = turns[i], table[i, to_come]
            if table[i + 1, to_come] + DELETE == cost:
                letters.append("D")
                i += 1
            elif system:
                letters.append("K")
                system = False
                i += 1
            elif to_come and plain[i, to_come - 1] + INSERT == cost:
                letters.append("I")
                to_come -= 1
            else:
                letters.append("K" if turn.initial == next_speaker(to_come) else "R")
                to_come -= 1
                i += 1
        return "".join(letters) + endings[3 if system else to_come].audit

    def best(costs: np.ndarray, lengths: np.ndarray, system: bool = False) -> Ending:
        least = int(costs[lengths].min(initial=NEVER))
        if least >= NEVER:
            return Ending(NEVER, "")
        return Ending(least, min(audit(int(n), system) for n in lengths if costs[n] == least))

    counts = np.arange(width)
    even = counts[~odd][1:]
    return [best(plain[0], counts[:1]), best(plain[0], counts[odd]), best(plain[0], even), best(with_system[0], even, True)]


def align(turns: list[Turn]) -> Ending:
    """The cheapest edits of a whole conversation, with one letter for each: D (delete), I (insert), K (keep)
    or R (give the turn to the other speaker)."""
    endings = NO_TURNS
    for end in range(len(turns), 0, -BLOCK):
        endings = align_block(turns[max(0, end - BLOCK) : end], endings)
    return min(endings[0], endings[2], endings[3])


def repaired(audit: str, rows: list[tuple[str, int, int]]) -> Iterator[tuple[int, str | None, int | None, int | None]]:
    """The turns that ``audit`` leaves of ``rows`` (initial and key of each): position, new role if any, and
    the key of the text unless the turn is inserted."""
    length = len(audit) - audit.count("D")
    source, position = iter(rows), 0
    for letter in audit:
        row = None if letter == "I" else next(source)
        if letter == "D":
            continue
        role = None if letter == "K" else SPEAKERS[next_speaker(length - position)]
        yield (position, role, *(row[1:] if row else (None, None)))
        position += 1


def plan_conversation(conv_id: object, rows: Iterator[tuple]) -> Iterator[tuple]:
    """The rows of a plan for one conversation, given its sorted turns. Only the first row has the counts."""
    numbers: set[int] = set()
    seen: set[tuple[int, int]] = set()
    turns: list[Turn] = []
    sources: list[tuple[str, int, int]] = []
    blanks = duplicates = truncated = 0
    for _, number, initial, blank, cut_off, *key in rows:
        if number is not None:
            numbers.add(number)
        repeated = tuple(key) in seen
        seen.add(tuple(key))
        useless = blank or repeated
        blanks += blank
        duplicates += repeated and not blank
        truncated += cut_off and not useless
        turns.append(Turn(initial, useless, cut_off and not useless))
        sources.append((initial, *key))
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a.initial + b.initial not in ("su", "ua", "au") for a, b in pairwise(turns))
    cost, audit = align(turns)
    edits = list(repaired(audit, sources))
    yield conv_id, 0, gaps, blanks, duplicates, truncated, illegal, cost, audit, edits[:PART]
    for part in range(1, -(-len(edits) // PART)):
        yield conv_id, part, *[None] * 7, edits[part * PART : (part + 1) * PART]


def text_key(*names: str) -> list[Column]:
    """A 128-bit hash of a turn's role and text, in two halves called ``names``."""
    return [F.xxhash64(F.lit(half), "role", F.lit(0), "text").alias(name) for half, name in enumerate(names)]


def plan_repairs(turns: DataFrame) -> DataFrame:
    """What is wrong with each conversation, and the edits that mend it.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Turns count in the order of ``turn``, those
    without a number first, equal ones by role and text. A turn's first fault counts: ``blank`` (no text but
    white space), ``duplicate`` (role and text seen earlier) or ``truncated`` (no full stop, question or
    exclamation mark at the end). ``gaps`` counts turn numbers that are missing, ``illegal`` the neighbours
    whose speakers can't follow each other. Turns without a conversation form one. Missing roles fit no
    speaker. The plan is written to the checkpoint folder.
    """
    text = F.btrim(F.coalesce("text", F.lit("")), F.lit(BLANKS))
    slim = turns.select(
        "conv_id",
        "turn",
        F.coalesce(F.substring("role", 1, 1), F.lit("")).alias("initial"),
        (text == "").alias("blank"),
        (~F.substring(text, -1, 1).isin(".", "!", "?")).alias("cut_off"),
        *text_key("key1", "key2"),
        "role",
        F.substring("text", 1, 32).alias("beginning"),
    )
    order = ["conv_id", "turn", "role", "beginning", "key1", "key2"]
    sorted_turns = slim.repartition("conv_id").sortWithinPartitions(*order).drop("role", "beginning")
    schema = T.StructType(
        [
            turns.schema["conv_id"],
            T.StructField("part", T.LongType()),
            *[T.StructField(name, T.LongType()) for name in COUNTS],
            T.StructField("audit", T.StringType()),
            T.StructField("edits", EDITS),
        ]
    )

    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        types = [first.schema.field("conv_id").type, *[pa.int64()] * 7, pa.string(), ARROW_EDITS]
        rows = (row for batch in chain([first], batches) for row in zip(*(c.to_pylist() for c in batch.columns)))
        conversations = groupby(rows, key=lambda row: row[0])
        plans = (part for conv_id, conversation in conversations for part in plan_conversation(conv_id, conversation))
        while ready := list(islice(plans, 1000)):
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*ready), types)], schema.names)

    return cut_lineage(map_batches(sorted_turns, plan, schema))


def conversation_faults(plan: DataFrame) -> DataFrame:
    """One row per conversation of a plan: its faults, the ``cost`` of its repair and the ``audit`` of edits."""
    return plan.where("part = 0").select("conv_id", *COUNTS, "audit")


def repaired_turns(turns: DataFrame, plan: DataFrame) -> DataFrame:
    """The turns that a plan leaves of ``turns``: ``conv_id``, ``position`` from 0, ``role`` and ``text``."""
    edits = plan.select("conv_id", F.explode("edits").alias("edit")).select("conv_id", "edit.*")
    # A turn that occurs twice in a conversation is kept once.
    texts = turns.select(F.col("conv_id").alias("of"), F.col("role").alias("said_by"), "text", *text_key("first", "second"))
    texts = texts.dropDuplicates(["of", "first", "second"])
    matched = F.col("conv_id").eqNullSafe(F.col("of")) & (F.col("key1") == F.col("first")) & (F.col("key2") == F.col("second"))
    return edits.join(texts, matched, "left").select(
        "conv_id", "position", F.coalesce("role", "said_by").alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
