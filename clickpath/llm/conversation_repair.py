"""Repair conversations whose turns are missing, empty, repeated, cut off or out of order.

A sound conversation starts with at most one system turn, and then user and assistant
take turns, the assistant last.  Each turn can be kept, given to another speaker or
deleted, and empty turns can be inserted; every edit has a cost.

The cheapest repair is found as a lightest derivation after Knuth.  An item says that a
number of turns are dealt with and what may come next.  A deduction joins an item and one
edit to a further item; its weight is the pair (cost, edits so far).  An agenda pops items
by weight, so that an item's first weight is its least, until the goal, all turns dealt with
and the conversation complete, comes up.  This holds as a deduction never lowers a weight and
keeps the order of two weights of an item: of two lists of edits for the same turns, at the
same cost, neither begins with the other.

Turns stream through in order.  Edits that all open derivations share are final, so a very
long conversation is repaired a stretch at a time and never held as a whole.
"""

from __future__ import annotations

import hashlib
import os.path
from collections import deque
from collections.abc import Callable, Iterator
from heapq import heappop, heappush
from itertools import groupby, islice
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

KEEP, REROLE, DELETE, INSERT = "KRDI"

#: Cost of each edit, and what an undeleted turn costs on top if its text is cut off.
COSTS = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
CUT_OFF = 5

#: Which speaker may come after which; the empty state is the start.
NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}
COMPLETE = ("", "a")
ROLES = {"u": "user", "a": "assistant"}

WHITE_SPACE = " \t\n\v\f\r"

#: Turns of a conversation that are searched together.
STRETCH = 256


class Turn(NamedTuple):
    """What the search has to know of a turn: its role's initial and its fault, if any."""

    speaker: str
    fault: str | None


def edits(turn: Turn | None, state: str) -> Iterator[tuple[int, str, str]]:
    """Edits that may come next in a state, as (cost, letter, new state); ``turn`` is None at the end."""
    for speaker in NEXT[state]:
        if speaker in ROLES:
            yield COSTS[INSERT], INSERT, speaker
    if turn is None:
        return
    yield COSTS[DELETE], DELETE, state
    if turn.fault in ("blank", "duplicate"):
        return
    more = CUT_OFF if turn.fault == "truncated" else 0
    for speaker in NEXT[state]:
        if speaker == turn.speaker:
            yield COSTS[KEEP] + more, KEEP, speaker
        elif speaker in ROLES:
            yield COSTS[REROLE] + more, REROLE, speaker


def lightest(turns: list[Turn], begun: dict[str, tuple[int, str]], last: bool) -> dict[str, tuple[int, str]]:
    """Least weight of every state after ``turns``; with ``last``, only that of the goal.

    ``begun`` has the weights of the states before them.
    """
    agenda = sorted((cost, audit, 0, state) for state, (cost, audit) in begun.items())
    final: set[tuple[int, str]] = set()
    found: dict[str, tuple[int, str]] = {}
    while agenda:
        cost, audit, at, state = heappop(agenda)
        if (at, state) in final:
            continue
        final.add((at, state))
        if at == len(turns):
            if last and state in COMPLETE:
                return {state: (cost, audit)}
            found[state] = cost, audit
        for more, letter, following in edits(turns[at] if at < len(turns) else None, state):
            item = (at + (letter != INSERT), following)
            if item not in final:
                heappush(agenda, (cost + more, audit + letter, *item))
    return found


def _fault(text: str, repeated: bool) -> str | None:
    text = text.rstrip(WHITE_SPACE)
    if not text:
        return "blank"
    if repeated:
        return "duplicate"
    return None if text[-1] in ".!?" else "truncated"


def repaired(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Repair one conversation.

    Takes (turn, role, text, repeated) in order, and yields (turn, role, text, old role,
    fault, edit, cost) for each of them and for inserted turns, in order.
    """
    waiting: deque[tuple] = deque()  # turns whose edit is not final
    open_states = {"": (0, "")}
    speaker = ""
    ahead = next(rows, None)
    while ahead is not None:
        stretch = []
        while ahead is not None and len(stretch) < STRETCH:
            turn, role, text, repeated = ahead
            fault = _fault(text or "", repeated)
            waiting.append((turn, role, text, fault))
            stretch.append(Turn((role or "")[:1], fault))
            ahead = next(rows, None)
        reached = lightest(stretch, open_states, ahead is None)
        # Two insertions lead from any state to where another one would have gone on.
        worth = min(cost for cost, _ in reached.values()) + 2 * COSTS[INSERT]
        reached = {state: weight for state, weight in reached.items() if weight[0] <= worth}
        audit = os.path.commonprefix([audit for _, audit in reached.values()])
        open_states = {state: (cost, edits[len(audit):]) for state, (cost, edits) in reached.items()}
        for letter in audit:
            turn, role, text, fault = (None, None, "", None) if letter == INSERT else waiting.popleft()
            cost = COSTS[letter] + (CUT_OFF if fault == "truncated" and letter != DELETE else 0)
            new = role
            if letter == KEEP:
                speaker = role[:1]
            elif letter != DELETE:
                speaker = "a" if speaker == "u" else "u"
                new = ROLES[speaker]
            yield turn, new, text, role, fault, letter, cost


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Give every turn an edit, so that each conversation is sound at the least cost.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are left out.
    A turn's fault is ``blank`` (only white space), else ``duplicate`` (role and text came
    earlier), else ``truncated`` (does not end in ``.``, ``!`` or ``?``), else null.  Blank and
    duplicate turns are deleted.  Of repairs of one cost, the one whose edits come first in
    the alphabet is taken.

    Returns a row for every turn and every inserted one, with the new ``role``, the
    ``old_role``, ``fault``, ``edit`` (K kept, R given to another speaker, D deleted, I
    inserted) and ``cost``.  The rows of a conversation follow each other in order.  Turns
    without a number come first, and turns with one number by role and text.  A null text
    is blank, a null role no known speaker, and turns without a ``conv_id`` are a
    conversation of their own.
    """
    columns = ["conv_id", "turn", "role", "text"]
    earlier = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    rows = (
        turns.select(columns).repartition("conv_id")
        .withColumn("repeated", F.row_number().over(earlier) > 1)
        .sortWithinPartitions("conv_id", "turn", "role", "text", "repeated")
    )
    kinds = {name: turns.schema[name].dataType.simpleString() for name in ("conv_id", "turn")}

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for conversation, group in groupby(_rows(batches), itemgetter(0)):
            for row in repaired(row[1:] for row in group):
                yield conversation, *row

    schema = f"conv_id {kinds['conv_id']}, turn {kinds['turn']}, role string, text string, old_role string, fault string, edit string, cost long"
    return _mapped(rows, repair, schema)


def repair_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Repair conversations and say for each what was wrong and what was done.

    Returns ``conv_id``, ``gaps`` (numbers missing between the first and last turn),
    ``blank``, ``duplicate`` and ``truncated`` turns, ``illegal`` (neighbours that may not
    follow each other), the repair's ``cost`` and ``audit`` (its edits in order), and
    ``repaired_sha256``, of the repaired turns as ``role:text`` lines.  Conversations that
    have a row in ``conversations`` but no turns have zeros, no edits and the digest of an
    empty text.
    """
    repairs = repair_conversations(turns)

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for conversation, group in groupby(_rows(batches), itemgetter(0)):
            faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
            first = number = speaker = None
            numbers = illegal = total = 0
            audit, digest, between = [], hashlib.sha256(), ""
            for _, turn, role, text, old_role, fault, edit, cost in group:
                audit.append(edit)
                total += cost
                if edit != DELETE:
                    digest.update(f"{between}{role}:{text}".encode())
                    between = "\n"
                if edit == INSERT:
                    continue
                if fault:
                    faults[fault] += 1
                if turn is not None:
                    first = turn if first is None else first
                    numbers += turn != number
                    number = turn
                initial = (old_role or "")[:1]
                illegal += speaker is not None and speaker + initial not in ("su", "ua", "au")
                speaker = initial
            gaps = 0 if first is None else number - first + 1 - numbers
            yield conversation, gaps, *faults.values(), illegal, total, "".join(audit), digest.hexdigest()

    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    kind = turns.schema["conv_id"].dataType.simpleString()
    schema = f"conv_id {kind}, {', '.join(f'{name} long' for name in counts)}, audit string, repaired_sha256 string"
    found = _mapped(repairs, report, schema)
    if conversations is None:
        return found
    every = conversations.select(F.col("conv_id").alias("every_id")).distinct()
    empty = hashlib.sha256().hexdigest()
    return every.join(found, F.col("every_id").eqNullSafe(F.col("conv_id")), "left").select(
        F.col("every_id").alias("conv_id"), *[F.coalesce(name, F.lit(0)).alias(name) for name in counts],
        F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("repaired_sha256", F.lit(empty)).alias("repaired_sha256"),
    )


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _mapped(rows: DataFrame, convert: Callable[[Iterator[pa.RecordBatch]], Iterator[tuple]], schema: str) -> DataFrame:
    """Turn each partition's rows into others, in order, a thousand at a time."""
    target = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = convert(batches)
        while part := list(islice(found, 1000)):
            columns = [pa.array(column, field.type) for column, field in zip(zip(*part), target)]
            yield pa.RecordBatch.from_arrays(columns, schema=target)

    return rows.mapInArrow(run, schema)
