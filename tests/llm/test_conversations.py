"""Conversation repair against an exhaustive search on short made-up chats."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

from ticksmith.llm import conversation_repair as repair


def cheapest(rows) -> tuple[int, str, list[tuple[str, str]]]:
    """The first result of a best-first search over all edits: least cost, then ASCII order."""
    heap = [(0, "", 0, "", ())]
    while True:
        cost, audit, k, last, kept = heapq.heappop(heap)
        if k == len(rows) and last in ("", "a"):
            return cost, audit, list(kept)
        due = "assistant" if last == "u" else "user"
        heapq.heappush(heap, (cost + 2, audit + "I", k, due[0], (*kept, (due, ""))))
        if k < len(rows):
            role, text, fault = rows[k]
            heapq.heappush(heap, (cost + 3, audit + "D", k + 1, last, kept))
            if fault not in ("blank", "duplicate"):
                extra = int(fault == "truncated")
                heapq.heappush(heap, (cost + 2 + extra, audit + "R", k + 1, due[0], (*kept, (due, text))))
                if role[:1] == due[0] or (last == "" and role[:1] == "s"):
                    heapq.heappush(heap, (cost + extra, audit + "K", k + 1, role[:1], (*kept, (role, text))))


def expected(turns):
    seen, rows = set(), []
    for turn, role, text in turns:
        visible = re.findall("[^\x20\x09-\x0D]", text)
        fault = ("blank" if not visible else "duplicate" if (role, text) in seen
                 else "truncated" if visible[-1] not in ".!?" else "")
        seen.add((role, text))
        rows.append((role, text, fault))
    numbers = [turn for turn, _, _ in turns if turn is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    pairs = [a[0][:1] + b[0][:1] for a, b in zip(rows, rows[1:])]
    cost, audit, kept = cheapest(rows)
    digest = hashlib.sha256("\n".join(f"{r}:{t}" for r, t in kept).encode()).hexdigest()
    faults = [sum(f == name for _, _, f in rows) for name in ("blank", "duplicate", "truncated")]
    return (gaps, *faults, sum(p not in ("su", "ua", "au") for p in pairs), cost, audit, digest), kept


def test_repairs_equal_exhaustive_search(spark):
    rng = random.Random(5)
    roles = ["user", "assistant", "user", "assistant", "system", "tool", ""]
    texts = ["Yes.", "No!", "Why?\n", "cut", "", " \t", "Über.", "été"]  # made-up chat turns
    chats, rows = {}, []
    for conv_id in range(150):
        turns = [(k + rng.randint(0, 1) * 10 if k else None, rng.choice(roles), rng.choice(texts)) for k in range(rng.randint(1, 5))]
        chats[conv_id] = sorted({t[0]: t for t in turns}.values(), key=lambda t: (t[0] is not None, t[0]))
        rows += [(conv_id, *t, "x") for t in chats[conv_id]]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, audit string")
    reports = repair.conversation_reports(turns, spark.createDataFrame([(1,), (999,)], "conv_id long")).cache()
    digests = {r.conv_id: r.repaired_sha256 for r in repair.repaired_digests(turns, reports).collect()}
    found = {r.conv_id: (*r[1:], digests[r.conv_id]) for r in reports.collect()}
    want = {k: expected(chat) for k, chat in chats.items()}
    assert found.pop(999) == (0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())
    assert found == {k: report for k, (report, _) in want.items()}
    repaired = {}
    for r in sorted(repair.repaired_turns(turns, reports).collect(), key=lambda r: (r.conv_id, r.position)):
        repaired.setdefault(r.conv_id, []).append((r.role, r.text))
    assert repaired == {k: kept for k, (_, kept) in want.items() if kept}


def test_nulls_copies_and_empty_tables(spark):
    rows = [(1, 0, None, None), (1, 1, "user", "Hi."), (1, 1, "user", "Hi."), (None, None, "user", "Bye.")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {r.conv_id: (r.gaps, r.blank, r.duplicate, r.cost, r.audit) for r in repair.conversation_reports(turns).collect()}
    assert found == {1: (0, 1, 1, 8, "DKDI"), None: (0, 0, 0, 2, "KI")}
    reports = repair.conversation_reports(turns.limit(0))
    assert reports.count() == repair.repaired_turns(turns.limit(0), reports).count() == 0
