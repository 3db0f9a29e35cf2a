"""Conversation repair against a search over all edits, on chat turns made up for the test."""

import hashlib
import heapq
import random
import re

import numpy as np
import pytest

from skyjoin.llm import conversation_repair
from skyjoin.llm.conversation_repair import least_steps, repair_conversations


def plain_repair(rows):
    """The same figures by a search for the cheapest, then first, list of edits."""
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, *r[1:]))
    seen, faults = set(), []
    for _, role, text in rows:
        last = text.rstrip(" \t\n\x0b\x0c\r")[-1:]
        faults.append("blank" if not last else "duplicate" if (role, text) in seen else "truncated" if last not in ".!?" else None)
        seen.add((role, text))
    after = lambda state, x: {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("a", "u"): "u", ("u", "a"): "a"}.get((state, x))
    heap, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, at, state, lines = heapq.heappop(heap)
        if at == len(rows) and state in ("", "a"):
            break
        if (at, state) in done:
            continue
        done.add((at, state))
        for role in ("user", "assistant"):
            if after(state, role[0]):
                heapq.heappush(heap, (cost + 3, audit + "I", at, role[0], (*lines, f"{role}:")))
        if at < len(rows):
            _, own, text = rows[at]
            heapq.heappush(heap, (cost + 4, audit + "D", at + 1, state, lines))
            if faults[at] not in ("blank", "duplicate"):
                for role, letter in ((own, "K"), ("user", "R"), ("assistant", "R")):
                    if to := after(state, role[:1]):
                        price = 3 * (letter == "R") + 3 * (faults[at] == "truncated")
                        heapq.heappush(heap, (cost + price, audit + letter, at + 1, to, (*lines, f"{role}:{text}")))
    turns = {t for t, *_ in rows if t is not None}
    legal = [a[1][:1] + b[1][:1] in ("su", "ua", "au") for a, b in zip(rows, rows[1:])]
    return (max(turns) - min(turns) + 1 - len(turns) if turns else 0, *[faults.count(f) for f in ("blank", "duplicate", "truncated")],
            legal.count(False), cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())


def compare(spark, rows, others=()):
    plain, by_conv = lambda x: " " if x is None else x, {c: [] for c in others}
    for conv, turn, role, text in rows:
        by_conv.setdefault(conv, []).append((turn, plain(role), plain(text)))
    messages = spark.createDataFrame([(*r, "x", 1) for r in rows], "conv_id long, turn int, role string, text string, letters string, pos int")
    found = repair_conversations(messages.repartition(3), spark.createDataFrame([(c,) for c in by_conv], "conv_id long")).collect()
    assert len(found) == len(by_conv)
    assert {r[0]: tuple(r)[1:] for r in found} == {c: plain_repair(r) for c, r in by_conv.items()}


def made_up_turns(rng, conv, n):
    texts = ["Hello.", "Why?", "No end", " ", "", "Yes! ", None, "One. Two"]
    turns = sorted(rng.sample(range(3 * n), n))
    return [(conv, None if rng.random() < 0.03 else t, rng.choice(["user", "assistant", "user", "assistant", "system", None, "tool", ""]),
             f"{t} well." if rng.random() < 0.6 else rng.choice(texts)) for t in turns]


@pytest.mark.parametrize("block_bits", [2, 13])
def test_repairs_equal_a_search_over_all_edits(spark, monkeypatch, block_bits):
    monkeypatch.setattr(conversation_repair, "_BLOCK_BITS", block_bits)  # small blocks part most conversations
    rng = random.Random(8)
    rows = [r for conv in (None, *range(60)) for r in made_up_turns(rng, conv, rng.randint(1, 12))] + made_up_turns(rng, 900, 150)
    rows += [r for r in rows if rng.random() < 0.1]
    rows += [(77, t, "user", "Again.") for t in range(20)] * 3  # one text fills a conversation
    compare(spark, rows, others=[500, 501])


def test_empty_tables(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert repair_conversations(none).count() == 0
    only = repair_conversations(none, spark.range(1).toDF("conv_id")).first()
    assert tuple(only) == (0, 0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())


def test_least_steps_follow_the_first_path_in_letter_order():
    rng = np.random.default_rng(3)
    n = 300
    arcs = np.where(rng.random((n, 3)) < 0.5, np.minimum(n - 1, np.arange(n)[:, None] + rng.integers(1, 9, (n, 3))), -1)
    arcs[-1] = -1
    step = least_steps(arcs)
    for i in range(n):
        targets = [t for t in arcs[i] if t >= 0]
        assert step[i] == (targets[0] if targets else i)
