"""Repair of chat conversations to alternating turns at the least cost.

A conversation is in order when it has an optional system turn and then one or
more pairs of a user and an assistant turn, or no turns at all. Edits keep a turn
(free), give it the role due at its place (cost 2), delete it (3) or insert an empty
turn (2). Blank and repeated turns must be deleted; a cut-off turn that stays costs 1.

Every turn is reduced to a signature: its role and its fault. The signatures of all
conversations form one automaton that is minimised from the end: endings that cost
the same from every state of the grammar share a node, so only a few dozen nodes
exist for any number of conversations. The cheapest edits are worked out once
per node, signature and state; a conversation only looks them up, once backwards for
its nodes and once forwards for its edits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

VISIBLE = r"[^\x20\x09-\x0D]"
SOUND, BLANK, REPEATED, CUT_OFF = range(4)
#: Grammar states: nothing yet, or the role of the last turn. A signature is 4 * fault + role.
START, SYSTEM, USER, ASSISTANT = range(4)
DUE = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
NAMES = {USER: "user", ASSISTANT: "assistant"}
LEGAL = {(SYSTEM, USER), (USER, ASSISTANT), (ASSISTANT, USER)}

REPORT = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string")


def _cheapest(options: dict[int, list[tuple[int, str, int]]]) -> tuple[tuple[int, str, int], ...]:
    """Per state the cheapest ``(cost, edits, next state)``, inserts included; ties go to the first letter in ASCII order."""
    best = {state: min(found) for state, found in options.items() if found}
    for _ in options:
        for state in options:
            if DUE[state] in best:
                cost, edits, after = best[DUE[state]]
                best[state] = min(best.get(state, (cost + 2, "I" + edits, after)), (cost + 2, "I" + edits, after))
    return tuple(best[state] for state in sorted(options))


@cache
def automaton() -> tuple[dict, tuple]:
    """``steps, last``: ``steps[node, signature]`` is the node before the turn and each state's edits up to it.

    Node 0 is the end of every conversation; ``last`` holds the inserts that are due there.
    """
    last = _cheapest({state: [(0, "", state)] if state in (START, ASSISTANT) else [] for state in DUE})
    costs = [tuple(cost for cost, _, _ in last)]
    steps = {}
    for node, ahead in enumerate(costs):  # grows while it is read
        for signature in range(16):
            fault, role = divmod(signature, 4)
            options = {state: [(3 + ahead[state], "D", state)] for state in DUE}
            for state, due in DUE.items() if fault in (SOUND, CUT_OFF) else ():
                extra = int(fault == CUT_OFF)
                options[state].append((2 + extra + ahead[due], "R", due))
                if role == due or (state, role) == (START, SYSTEM):
                    options[state].append((extra + ahead[role], "K", role))
            best = _cheapest(options)
            least = min(cost for cost, _, _ in best)
            relative = tuple(cost - least for cost, _, _ in best)
            if relative not in costs:
                costs.append(relative)
            edits = tuple((cost - ahead[after], edits, after) for cost, edits, after in best)
            steps[node, signature] = costs.index(relative), edits
    return steps, last


def cheapest_edits(signatures: bytes) -> tuple[int, str]:
    """Cost and edits (K, R, D, I in order) of the cheapest repair, of equal ones the ASCII-least."""
    steps, last = automaton()
    nodes, node = bytearray(len(signatures)), 0
    for k in range(len(signatures) - 1, -1, -1):
        nodes[k] = node
        node = steps[node, signatures[k]][0]
    total, state, audit = 0, START, []
    for node, signature in zip(nodes, signatures):
        cost, edits, state = steps[node, signature][1][state]
        total += cost
        audit.append(edits)
    return total + last[state][0], "".join(audit) + last[state][1]


def _reports(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One report per conversation from its signatures in order, null ones ignored; holds a few bytes per turn."""
    current, signatures, first, last, distinct = (), bytearray(), None, None, 0

    def report():
        faults = [sum(signatures.count(4 * fault + role) for role in range(4)) for fault in (BLANK, REPEATED, CUT_OFF)]
        illegal = sum((a & 3, b & 3) not in LEGAL for a, b in pairwise(signatures))
        gaps = 0 if first is None else last - first + 1 - distinct
        return (*current, gaps, *faults, illegal, *cheapest_edits(signatures))

    def table(rows):
        kinds = [pa.int64()] * 7 + [pa.string()]
        columns = list(zip(*rows)) or [()] * 8
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)],
                                          [field.split()[0] for field in REPORT.split(", ")])

    for batch in batches:
        done = []
        for conv_id, turn, signature in zip(*(column.to_pylist() for column in batch.columns)):
            if (conv_id,) != current:
                if current:
                    done.append(report())
                current, signatures, first, last, distinct = (conv_id,), bytearray(), None, None, 0
            if signature is not None:
                signatures.append(signature)
                if turn is not None:
                    distinct += turn != last
                    first, last = turn if first is None else first, turn
        yield table(done)
    if current:
        yield table([report()])


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, str | None, str | None]]:
    """``conv_id, role, text`` of every repaired turn in order, each conversation opened by a row of nulls.

    A conversation's edits come first, then its turns, so texts pass through one at a time.
    """
    conv_id, audit, at, state = None, "", 0, START

    def inserted():
        nonlocal at, state
        while at < len(audit) and audit[at] == "I":
            at, state = at + 1, DUE[state]
            yield conv_id, NAMES[state], ""

    for batch in batches:
        for owner, edits, role, text in zip(*(batch.column(k) for k in range(4))):
            edits = edits.as_py()
            if edits is not None:
                yield from inserted()
                conv_id, audit, at, state = owner.as_py(), edits, 0, START
                yield conv_id, None, None
                continue
            yield from inserted()
            edit, at = audit[at], at + 1
            if edit == "K":
                role = role.as_py()
                state = SYSTEM if role[0] == "s" else DUE[state]
                yield conv_id, role, text.as_py()
            elif edit == "R":
                state = DUE[state]
                yield conv_id, NAMES[state], text.as_py()
    yield from inserted()


def _turn_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    position, rows, size = 0, [], 0
    fields = [("conv_id", pa.int64()), ("position", pa.int64()), ("role", pa.string()), ("text", pa.string())]

    def table():
        columns = list(zip(*rows)) or [()] * 4
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, (_, t) in zip(columns, fields)], [n for n, _ in fields])

    for conv_id, role, text in _repaired(batches):
        if role is None:
            position = 0
            continue
        rows.append((conv_id, position, role, text))
        position, size = position + 1, size + len(text) + 50
        if size > 1 << 22:
            yield table()
            rows, size = [], 0
    yield table()


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    done, digest, empty = [], None, True

    def table():
        columns = list(zip(*done)) or [(), ()]
        return pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.string())],
                                          ["conv_id", "repaired_sha256"])

    for conv_id, role, text in _repaired(batches):
        if role is None:
            if digest is not None:
                done.append((owner, digest.hexdigest()))
            owner, digest, empty = conv_id, hashlib.sha256(), True
            if len(done) == 10_000:
                yield table()
                done = []
            continue
        digest.update(f"{'' if empty else chr(10)}{role}:{text}".encode())
        empty = False
    if digest is not None:
        done.append((owner, digest.hexdigest()))
    yield table()


def _ordered(turns: DataFrame) -> DataFrame:
    """``conv_id, turn, role, text, text_key``: nulls as empty texts, and the key that orders turns of equal number and role."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    return turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), role.alias("role"), text.alias("text"),
                        F.xxhash64(text).alias("text_key"))


def conversation_reports(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Faults and cheapest repair of every conversation of ``turns(conv_id, turn, role, text)``.

    Turns are taken by ``turn``, nulls first, those of equal number by role and a
    digest of the text. A turn's first fault counts: ``blank``, ``duplicate`` (role
    and text seen earlier in the conversation) or ``truncated`` (not ending in
    ``.!?``). ``gaps`` counts missing turn numbers and ``illegal`` neighbouring roles
    out of order; roles are told apart by their first letter. ``audit`` lists the
    edits by their initials. Null roles and texts count as empty; rows without a
    conv_id form one conversation; other columns are ignored. Ids of
    ``conversations`` without turns are reported with zeros and no edits.

    A conversation is walked through in one task, which holds a few bytes per turn
    and no texts.
    """
    rows = _ordered(turns)
    role = F.coalesce(F.element_at(F.create_map(*[F.lit(x) for x in ("s", SYSTEM, "u", USER, "a", ASSISTANT)]),
                                   F.substring("role", 1, 1)), F.lit(0))
    fault = F.when(~F.col("text").rlike(VISIBLE), BLANK).when(
        ~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), CUT_OFF).otherwise(SOUND)
    rows = rows.select("conv_id", "turn", "role", "text_key", role.alias("initial"), fault.alias("fault"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long")).distinct(), allowMissingColumns=True)
    seen = F.expr("row_number() over (partition by conv_id, role, text_key order by turn nulls first) > 1")
    fault = F.when(F.col("seen") & (F.col("fault") != BLANK), REPEATED).otherwise(F.col("fault"))
    ordered = rows.repartition("conv_id").withColumn("seen", seen).sortWithinPartitions(
        "conv_id", F.col("turn").asc_nulls_first(), "role", "text_key")
    return ordered.select("conv_id", "turn", (4 * fault + F.col("initial")).alias("signature")).mapInArrow(_reports, REPORT)


def _with_edits(turns: DataFrame, reports: DataFrame) -> DataFrame:
    """Every conversation's edits, then its turns in order."""
    rows = _ordered(turns).withColumn("audit", F.lit(None).cast("string")).unionByName(
        reports.select("conv_id", "audit"), allowMissingColumns=True)
    ordered = rows.repartition("conv_id").sortWithinPartitions(
        "conv_id", F.col("audit").isNull(), F.col("turn").asc_nulls_first(), "role", "text_key")
    return ordered.select("conv_id", "audit", "role", "text")


def repaired_turns(turns: DataFrame, reports: DataFrame) -> DataFrame:
    """``conv_id, position, role, text``: all conversations after the edits of their ``reports``."""
    return _with_edits(turns, reports).mapInArrow(_turn_rows, "conv_id long, position long, role string, text string")


def repaired_digests(turns: DataFrame, reports: DataFrame) -> DataFrame:
    """``conv_id, repaired_sha256``: digest of each repaired conversation's ``role:text`` lines."""
    return _with_edits(turns, reports).mapInArrow(_digests, "conv_id long, repaired_sha256 string")
