"""Repair of conversations, on turns made up for the tests."""

import hashlib
import itertools
from functools import cache

import numpy as np
from churnkit.llm import turn_repair as tr

ROLES = {"s": "system", "u": "user", "a": "assistant", " ": " "}


def plain_edits(turns):
    """The cheapest and then least edits over every way to repair the turns (initial and fault each)."""
    @cache
    def best(at, roles, inserted):
        options = []
        if at == len(turns) and roles in ("", "a"):
            options.append((0, ""))
        if inserted < 3:
            due = "a" if roles == "u" else "u"
            options.append(grown(2, "I", best(at, due, inserted + 1)))
        if at < len(turns):
            initial, fault = turns[at]
            options.append(grown(3, "D", best(at + 1, roles, 0)))
            if fault not in "bd":
                extra = fault == "t"
                follows = {"": "su", "s": "u", "u": "a", "a": "u"}[roles]
                if initial in follows:
                    options.append(grown(extra, "K", best(at + 1, initial, 0)))
                options.append(grown(2 + extra, "R", best(at + 1, follows[-1], 0)))
        return min((o for o in options if o), default=None)

    def grown(cost, edit, rest):
        return rest and (cost + rest[0], edit + rest[1])

    for at in reversed(range(0, len(turns), 50)):  # keeps the recursion short
        for roles in ("", "s", "u", "a"):
            best(at, roles, 0)
    return best(0, "", 0)


def test_search_finds_the_least_of_the_cheapest_edits():
    draw = np.random.default_rng(1)
    for _ in range(1000):
        turns = [str(draw.choice(list("suua a"))) + str(draw.choice(list("---tbd"))) for _ in range(draw.integers(0, 9))]
        want = plain_edits(tuple(turns))
        for size in (len(turns) + 1, 3, 1):  # in one block, and chained
            blocks = ["".join(turns[k : k + size]) for k in range(0, len(turns), size)] or [""]
            ends = [(k == 0, k == len(blocks) - 1) for k in range(len(blocks))]
            cost, edits = tr._chain([tr.block_options(code, *end) for code, end in zip(blocks, ends, strict=True)])
            assert (cost, "".join(edits)) == want, (turns, size)


def plain_repair(rows):
    """Faults, edits and the digest of one conversation's (turn, role, text)."""
    rows = sorted(((t, r or " ", " " if x is None else x) for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    numbers = {t for t, _, _ in rows if t is not None}
    seen, faults = set(), ""
    for _, role, text in rows:
        end = text.strip(" \t\n\v\f\r")[-1:]
        faults += "b" if not end else "d" if (role, text) in seen else "-" if end in ".!?" else "t"
        seen.add((role, text))
    cost, audit = plain_edits(tuple(r[1][0] + f for r, f in zip(rows, faults, strict=True)))
    kept, left = [], iter(rows)
    for edit in audit:
        _, role, text = (None, None, "") if edit == "I" else next(left)
        if edit != "D":
            kept.append([role if edit == "K" else None, text])
    for k, turn in enumerate(reversed(kept)):
        turn[0] = turn[0] or ("user" if k % 2 else "assistant")
    illegal = sum(a[1][0] + b[1][0] not in ("su", "ua", "au") for a, b in itertools.pairwise(rows))
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    lines = "\n".join(f"{role}:{text}" for role, text in kept)
    return (gaps, faults.count("b"), faults.count("d"), faults.count("t"), illegal, cost, audit, hashlib.sha256(lines.encode()).hexdigest())


def test_conversations_equal_a_plain_repair(spark):
    draw = np.random.default_rng(2)
    talks = {0: [(None, None, None)], 1: [(None, "user", "Hi."), (None, "assistant", "")],
             2: [(k, "user" if k % 2 else "assistant", f"{k} é" * (k % 7 + 1) + "." * (k % 5 > 0)) for k in range(400)]}
    for key in range(3, 60):
        talks[key] = [(None if draw.random() < 0.1 else int(draw.integers(0, 6)), ROLES[str(draw.choice(list("suuaa ")))],
                       str(draw.choice(["Yes.", "No", " \n", "Why?", "é ", "A\nb!  "]))) for _ in range(draw.integers(1, 8))]
    rows = [(key, *turn, 0) for key, talk in talks.items() for turn in talk]
    frame = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, place int").repartition(5)
    report, repaired = tr.repair_conversations(frame)
    found = report.join(tr.conversation_digests(repaired), "conv_id", "left").collect()
    empty = hashlib.sha256(b"").hexdigest()
    got = {r.conv_id: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit, r.repaired_sha256 or empty) for r in found}
    assert got == {key: plain_repair(talk) for key, talk in talks.items()}


def test_no_turns_give_no_conversations(spark):
    none = spark.createDataFrame([], "conv_id string, turn int, role string, text string")
    assert [frame.count() for frame in tr.repair_conversations(none)] == [0, 0]
