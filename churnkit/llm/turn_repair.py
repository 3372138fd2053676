"""Repair of chat turns that are lost, blank, repeated, cut off or under the wrong role.

A sound conversation has an optional system turn and then pairs of a user's and an
assistant's turn.  The cheapest edits that make one are found by iterative-deepening A*:
a depth-first search under a cost bound that rises by one, with a table of the states that
failed and the cost they had left.  Edits are tried in the order of their letters, so the
first accepted path is also the least of all cheapest ones as text.

Turns are searched in blocks, for every state that a block can begin and end in, and the
blocks' results are chained.  So the search stays short, and the blocks of a very long
conversation are searched side by side.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnkit.llm.storage import stored

BLOCK = 128
SPACE = " \t\n\x0b\f\r"
NOTHING, SYSTEM, USER, PAIRS, END = range(5)  # what the repaired turns so far end in; END: a sound conversation
SOUND = (NOTHING, PAIRS)
DELETE, INSERT, RENAME, CUT_OFF = 3, 2, 2, 1  # costs
LEGAL = {"su", "ua", "au"}
OPTION = "struct<begins: int, ends: int, cost: int, edits: string>"
TURN = "struct<edit: string, place: long, role: string>"
PLAN = f"struct<gaps: long, blank: long, duplicate: long, truncated: long, illegal: long, cost: long, audit: string, turns: array<{TURN}>>"


def _after(state: int, initial: str | None = None) -> int | None:
    """The state after a turn of this role (None: the role that is due), or None if it may not follow."""
    if state == USER:
        return PAIRS if initial in (None, "a") else None
    if initial == "s" and state == NOTHING:
        return SYSTEM
    return USER if initial in (None, "u") else None


def _search(turns: list[str], begins: int, ends: tuple[int, ...], last: bool) -> tuple[int, str] | None:
    """The least cost and edits that lead from one state to another; None if there are none.

    Each turn is the initial of its role and a letter for its fault.  Turns are only inserted
    before a turn, except in the last block, so that every insertion belongs to one block.
    """
    n = len(turns)
    due = [0] * (n + 1)  # what the faults from here on cost at least
    for at in reversed(range(n)):
        due[at] = due[at + 1] + (DELETE if turns[at][1] in "bd" else turns[at][1] == "t")
    failed: dict[tuple[int, int], int] = {}

    def moves(at: int, state: int) -> Iterator[tuple[str, int, int, int]]:
        if at < n:
            yield "D", DELETE, at + 1, state
        if at < n or last:
            yield "I", INSERT, at, _after(state)
        if at < n and turns[at][1] not in "bd":
            cut_off = CUT_OFF * (turns[at][1] == "t")
            kept = _after(state, turns[at][0])
            if kept is not None:
                yield "K", cut_off, at + 1, kept
            yield "R", RENAME + cut_off, at + 1, _after(state)

    def path(at: int, state: int, left: int) -> str | None:
        if at == n and state in ends:
            return ""
        if failed.get((at, state), -1) < left:
            for edit, cost, to, becomes in moves(at, state):
                if cost + due[to] <= left:
                    rest = path(to, becomes, left - cost)
                    if rest is not None:
                        return edit + rest
            failed[at, state] = left
        return None

    least = DELETE * (n - (begins == NOTHING)) if ends == (SYSTEM,) else DELETE * n if ends == (NOTHING,) else due[0]
    for bound in range(least, DELETE * n + 2 * INSERT + 1):  # before a user's turn, all but a system turn has to go
        found = path(0, begins, bound)
        if found is not None:
            return bound, found
    return None


@lru_cache(maxsize=50_000)
def block_options(code: str, first: bool = True, last: bool = True) -> list[tuple[int, int, int, str]]:
    """The cheapest edits of a block between all states that it can begin and end in (begins, ends, cost, edits)."""
    turns = [code[at : at + 2] for at in range(0, len(code), 2)]
    options = []
    for begins in (NOTHING,) if first else (NOTHING, SYSTEM, USER, PAIRS):
        for ends in (END,) if last else (NOTHING, SYSTEM, USER, PAIRS):
            if ends == NOTHING != begins or (ends == SYSTEM and begins in (USER, PAIRS)):
                continue  # no edit leads back
            found = _search(turns, begins, SOUND if ends == END else (ends,), ends == END)
            if found:
                options.append((begins, ends, *found))
    return options


def _chain(blocks: list[list[tuple[int, int, int, str]]]) -> tuple[int, list[str]]:
    """The least cost over all blocks, and the edits of each: the least as text among the cheapest."""
    to_go, costs = {END: 0}, []
    for options in reversed(blocks):
        costs.append(to_go)
        reached: dict[int, int] = {}
        for begins, ends, cost, _ in options:
            if ends in to_go:
                reached[begins] = min(cost + to_go[ends], reached.get(begins, cost + to_go[ends]))
        to_go = reached
    state, left, edits = NOTHING, to_go[NOTHING], []
    for options, after in zip(blocks, reversed(costs), strict=True):
        chosen, ends, cost = min((text, ends, cost) for begins, ends, cost, text in options
                                 if begins == state and ends in after and cost + after[ends] == left)
        edits.append(chosen)
        state, left = ends, left - cost
    return to_go[NOTHING], edits


def _plan(blocks: list) -> tuple:
    """Faults, cheapest edits and repaired turns of a conversation, from its blocks in order."""
    code = "".join(block.code for block in blocks)
    cost, edits = _chain([block.options for block in blocks])
    known = [block for block in blocks if block.low is not None]
    shared = sum(one.high == two.low for one, two in pairwise(known))
    gaps = known[-1].high - known[0].low + 1 - sum(block.n_turns for block in known) + shared if known else 0
    turns, audit = [], "".join(edits)
    left = len(audit) - audit.count("D")  # repaired turns to come: an even number before each user's turn
    for block, own in zip(blocks, edits, strict=True):
        place = block.place
        for edit in own:
            if edit != "D":
                role = None if edit == "K" else "assistant" if left % 2 else "user"
                turns.append((edit, None if edit == "I" else place, role))
                left -= 1
            place += edit != "I"
    faults = code[1::2]
    illegal = sum(a + b not in LEGAL for a, b in pairwise(code[::2]))
    return gaps, faults.count("b"), faults.count("d"), faults.count("t"), illegal, cost, audit, turns


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Faults and edits of each conversation, and its repaired turns.

    ``turns`` has conv_id, turn, role and text; other columns are ignored.  Turns are taken by
    number, nulls first; those with one number by role and text.  A null role or text is one
    space, as is an empty role.  A turn has one fault at most: blank (white space only),
    duplicate (role and text came before) or truncated (doesn't end in ``.``, ``!`` or ``?``).

    The first result has a row per conversation: conv_id, gaps (missing turn numbers), blank,
    duplicate, truncated, illegal (neighbours whose roles may not follow one another), cost and
    audit, a letter per edit: D deletes a turn, I inserts an empty one, K keeps one, R gives one
    another role.  The second has the turns that are left: conv_id, position, edit, role, text.
    Empty tables give empty results.

    Texts are only sorted and joined, never gathered by conversation.  What meets in one place
    is about as long as the audit.
    """
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"),
                        F.when(F.col("role") != "", F.col("role")).otherwise(" ").alias("role"),
                        F.coalesce("text", F.lit(" ")).alias("text"))
    order = ["conv_id", "turn", "role", "text"]
    rows = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                  .withColumn("place", F.monotonically_increasing_id()), "turns")

    ending = F.right(F.rtrim("text", F.lit(SPACE)), F.lit(1))
    marks = rows.select("conv_id", "turn", "place", F.left("role", F.lit(1)).alias("initial"), ending.alias("ending"),
                        F.md5(F.concat(F.length("role"), F.lit(":"), "role", "text")).alias("said"))
    repeats = (marks.where("ending <> ''").groupBy("conv_id", "said").agg(F.min("place").alias("first"), F.count("*").alias("n"))
               .where("n > 1").select(F.col("conv_id").alias("in_conv"), F.col("said").alias("same"), "first"))
    marks = marks.join(repeats, F.col("conv_id").eqNullSafe(F.col("in_conv")) & (F.col("said") == F.col("same")), "left")
    fault = (F.when(F.col("ending") == "", "b").when(F.col("place") > F.col("first"), "d")
             .when(F.col("ending").isin(".", "!", "?"), "-").otherwise("t"))

    coded = F.transform(F.sort_array(F.collect_list(F.struct("place", F.concat("initial", fault).alias("code")))), lambda x: x.code)
    blocks = marks.groupBy("conv_id", F.expr(f"place div {BLOCK}").alias("block")).agg(
        F.min("place").alias("place"), F.min("turn").alias("low"), F.max("turn").alias("high"),
        F.size(F.collect_set("turn")).alias("n_turns"), F.concat_ws("", coded).alias("code"))
    extent = blocks.groupBy(F.col("conv_id").alias("in_conv")).agg(F.min("block").alias("first"), F.max("block").alias("last"))
    blocks = blocks.join(extent.where("first < last"), F.col("conv_id").eqNullSafe(F.col("in_conv")), "left")
    options = F.udf(block_options, f"array<{OPTION}>", useArrow=True)
    begins, ends = (F.coalesce(F.col("block") == F.col(end), F.lit(True)) for end in ("first", "last"))
    blocks = blocks.withColumn("options", options("code", begins, ends))
    whole = F.sort_array(F.collect_list(F.struct("place", "low", "high", "n_turns", "code", "options")))
    plans = stored(blocks.groupBy("conv_id").agg(whole.alias("blocks"))
                   .select("conv_id", F.udf(_plan, PLAN, useArrow=True)("blocks").alias("plan")).select("conv_id", "plan.*"), "repairs")

    edits = plans.select("conv_id", F.posexplode("turns").alias("position", "turn")).select("conv_id", "position", "turn.*")
    key = F.coalesce("place", -1 - F.pmod(F.xxhash64("conv_id", "position"), F.lit(1 << 40)))  # spreads inserted turns, which have no place
    texts = rows.select(F.col("place").alias("at"), F.col("role").alias("old_role"), "text")
    repaired = edits.join(texts, key == F.col("at"), "left").select(
        "conv_id", "position", "edit", F.coalesce("role", "old_role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return plans.drop("turns"), repaired


def _digests(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    now, digest = None, None
    for frame in frames:
        done = []
        for conv_id, position, line in zip(frame.conv_id, frame.position, frame.line, strict=True):
            if position == 0:
                if digest:
                    done.append((now, digest.hexdigest()))
                now, digest = conv_id, hashlib.sha256()
            digest.update(("\n" * (position > 0) + line).encode())
        yield pd.DataFrame(done, columns=["conv_id", "repaired_sha256"])
    if digest:
        yield pd.DataFrame([(now, digest.hexdigest())], columns=["conv_id", "repaired_sha256"])


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's ``role:text`` lines (conv_id, repaired_sha256), read as a stream, so of any length."""
    lines = repaired.select("conv_id", "position", F.concat("role", F.lit(":"), "text").alias("line"))
    kind = repaired.schema["conv_id"].dataType.simpleString()
    return (lines.repartition("conv_id").sortWithinPartitions("conv_id", "position")
            .mapInPandas(_digests, f"conv_id {kind}, repaired_sha256 string"))
