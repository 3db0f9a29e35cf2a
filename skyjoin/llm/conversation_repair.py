"""Repair of damaged conversations with the fewest and cheapest edits.

A sound conversation has an optional system message and then pairs of a user
and an assistant message.  Faulty messages are deleted, given another role or
preceded by inserted ones, at a cost for each edit.  Costs are found by dynamic
programming over four states; of the edit lists that cost least, the first one
in the order of its letters is taken.  It is found by prefix doubling: the
points of the optimal paths are ranked by their next 1, 2, 4, ... letters, and
pointers that jump as far lead along the path.

Conversations may have any length.  Messages are cut into blocks of bounded
size; what a block does to each state is put together over the blocks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyjoin.llm.tables import settled

_WHITE = " \t\n\x0b\x0c\r"
_BLOCK_BITS = 13  # a block has up to 2 ** 13 different messages

# States: nothing yet, system message, user message, assistant message.
_NEXT = np.array([2, 2, 3, 2])  # after a message that is inserted or given a new role
_KEPT = {"s": [1, -1, -1, -1], "u": [2, 2, -1, 2], "a": [-1, -1, 3, -1]}  # after a kept message, by its initial
_ROLE = {2: "user", 3: "assistant"}
_LETTERS = "DIKR"  # delete, insert, keep, new role
_DELETE, _INSERT, _NEW_ROLE, _TRUNCATED = 4, 3, 3, 3
_NEVER = 1 << 40
_INSERTED = np.array([[0, _NEVER, 3, 6], [_NEVER, 0, 3, 6], [_NEVER, _NEVER, 0, 3], [_NEVER, _NEVER, 3, 0]])
_AT_END = _INSERTED[:, [0, 3]].min(axis=1)  # cost of the inserts that complete a conversation

_EDGES = "conv_id {0}, block long, costs array<long>, initial string, turn long"
_ENDS = "conv_id {0}, block long, ends array<long>, begun boolean, more boolean, initial string, turn long"
_EDITS = ("conv_id {0}, turn long, h1 long, h2 long, block long, pos long, entry int, exit int, letters string, role string, "
          "lead string, tail string, cost long, illegal long, new_turn long")


def _cheapest(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Cost from each state to each, by way of the best state in between."""
    return (a[..., :, :, None] + b[..., None, :, :]).min(axis=-2)


class _Block:
    """The messages of one block in order, cut into segments, one per conversation."""

    def __init__(self, table: pa.Table):
        self.table = table = table.sort_by("pos").combine_chunks()
        codes = table["conv_id"].combine_chunks().dictionary_encode(null_encoding="encode").indices.to_numpy()
        self.starts = np.flatnonzero(np.diff(codes, prepend=-1))
        self.stops = np.append(self.starts[1:], len(codes))
        self.segment = np.repeat(np.arange(len(self.starts)), self.stops - self.starts)
        self.initials = [role[:1] for role in table["role"].to_pylist()]
        fault, self.copies = table["fault"].to_pylist(), table["copies"].to_numpy()
        more = (self.copies - 1) * _DELETE  # further copies always go
        cut = np.array([f == "truncated" for f in fault]) * _TRUNCATED
        self.forced = np.array([f in ("blank", "duplicate") for f in fault])
        self.delete, self.keep, self.new_role = self.copies * _DELETE, more + cut, more + cut + _NEW_ROLE
        self.kept = np.array([_KEPT.get(x, [-1] * 4) for x in self.initials])
        self.kept[self.forced] = -1

    def suffix_costs(self) -> np.ndarray:
        """For each message, the least cost from each state before it to each one after its segment."""
        m = len(self.segment)
        step = np.full((m, 4, 4), _NEVER)
        for s in range(4):
            step[:, s, s] = self.delete
            kept = np.flatnonzero(self.kept[:, s] >= 0)
            step[kept, s, self.kept[kept, s]] = np.minimum(step[kept, s, self.kept[kept, s]], self.keep[kept])
            free = np.flatnonzero(~self.forced)
            step[free, s, _NEXT[s]] = np.minimum(step[free, s, _NEXT[s]], self.new_role[free])
        costs, span = np.minimum(_cheapest(_INSERTED, step), _NEVER), 1
        longest = (self.stops - self.starts).max()
        while span < longest:
            at = np.flatnonzero(np.arange(m) + span < self.stops[self.segment])
            costs[at] = np.minimum(_cheapest(costs[at], costs[at + span]), _NEVER)
            span *= 2
        return costs


def _edge_costs(table: pa.Table) -> pa.Table:
    """The first and the last segment of a block, which may go on in other blocks."""
    block = _Block(table)
    costs, edges = block.suffix_costs(), sorted({0, len(block.starts) - 1})
    first, last = block.starts[edges], block.stops[edges] - 1
    found = block.table.select(["conv_id", "block"]).take(first)
    return found.append_column("costs", pa.array([costs[i].ravel().tolist() for i in first], pa.list_(pa.int64()))) \
        .append_column("initial", pa.array([block.initials[i] for i in last], pa.string())).append_column("turn", block.table["turn"].take(last))


def _segment_ends(table: pa.Table) -> pa.Table:
    """For each segment of one conversation, the costs that follow it and what comes before it."""
    table = table.sort_by("block")
    n, ends = len(table), [_AT_END]
    for costs in reversed(table["costs"].to_pylist()[1:]):
        ends.append((np.array(costs).reshape(4, 4) + ends[-1]).min(axis=1))
    before = lambda name: pa.array([None, *table[name].to_pylist()[:-1]], table.schema.field(name).type)
    return table.select(["conv_id", "block"]).append_column("ends", pa.array([e.tolist() for e in reversed(ends)], pa.list_(pa.int64()))) \
        .append_column("begun", pa.array([i > 0 for i in range(n)])).append_column("more", pa.array([i < n - 1 for i in range(n)])) \
        .append_column("initial", before("initial")).append_column("turn", before("turn"))


def _jumps(step: np.ndarray) -> list[np.ndarray]:
    """Pointers 1, 2, 4, ... steps ahead, up to the ends of all paths."""
    jumps = [step]
    while not np.array_equal(ahead := jumps[-1][jumps[-1]], jumps[-1]):
        jumps.append(ahead)
    return jumps


def least_steps(arcs: np.ndarray) -> np.ndarray:
    """The next point of each point's least path.

    ``arcs`` has a row for each point and a column for each letter, in order;
    -1 means that there is none.  Points without arcs end a path.  Points are
    ranked by their first letter, then by twice as many letters in each round.
    """
    points = np.arange(len(arcs))
    over = (arcs < 0).all(axis=1)
    letter = np.where(over, 0, 1 + (arcs >= 0).argmax(axis=1))
    rank = letter.astype(np.int64)
    for jump in _jumps(np.where(over, points, arcs[points, letter - 1])):
        rank = np.unique(rank * len(arcs) + rank[jump], return_inverse=True)[1]
    order = np.where(arcs < 0, np.iinfo(np.int64).max, np.arange(arcs.shape[1]) * len(arcs) + rank[arcs])
    return np.where(over, points, arcs[points, order.argmin(axis=1)])


def _alternating(count: int, last: int) -> list[str]:
    """Roles of ``count`` inserted messages of which the last one leads to the state ``last``."""
    return [_ROLE[2 + (last + count - 1 - i) % 2] for i in range(count)]


def _edits(table: pa.Table, ends: pa.Table) -> pa.Table:
    """The edits of each message of a block, for every state in which its segment can be entered."""
    block = _Block(table)
    m, n_segments = len(block.segment), len(block.starts)
    after = np.tile(_AT_END, (n_segments, 1))
    begun, more, before = np.zeros(n_segments, bool), np.zeros(n_segments, bool), {}
    rows = ends.sort_by("block").to_pylist()
    firsts = block.table["conv_id"].take(block.starts).to_pylist()
    for row in rows:
        g = 0 if row["conv_id"] == firsts[0] else n_segments - 1
        after[g], begun[g], more[g], before[g] = row["ends"], row["begun"], row["more"], (row["initial"], row["turn"])

    # Each segment has one point more than messages, and each point four states.
    place, last = np.arange(m) + block.segment, block.stops + np.arange(n_segments)
    cost = np.empty((m + n_segments, 4), np.int64)
    cost[last] = after
    cost[place] = (block.suffix_costs() + after[block.segment][:, None, :]).min(axis=2)
    arcs = np.full((m + n_segments, 4, 4), -1)
    for s in range(4):
        def optimal(points, price, target, letter):
            hit = cost[points, s] == price + cost[target // 4, target % 4]
            arcs[points[hit], s, letter] = target[hit]

        to = (place + 1) * 4
        optimal(place, block.delete, to + s, 0)
        inserts = np.concatenate([place, last[~more]]) if s in (1, 2) else place
        optimal(inserts, _INSERT, inserts * 4 + _NEXT[s], 1)
        kept, free = block.kept[:, s] >= 0, ~block.forced
        optimal(place[kept], block.keep[kept], to[kept] + block.kept[kept, s], 2)
        optimal(place[free], block.new_role[free], to[free] + _NEXT[s], 3)
    arcs = arcs.reshape(-1, 4)
    step = least_steps(arcs)
    jumps = _jumps(step)
    letter = np.where(step == np.arange(len(step)), -1, (arcs == step[:, None]).argmax(axis=1)).reshape(-1, 4)

    turns = block.table["turn"].to_pylist()
    roles = block.table["role"].to_pylist()
    parts = []
    for entry in range(4):
        segments = np.flatnonzero(begun) if entry else np.arange(n_segments)
        if not len(segments):
            continue
        on = np.zeros(len(step), bool)
        on[(block.starts + np.arange(n_segments))[segments] * 4 + entry] = True
        for jump in jumps:
            on[jump[np.flatnonzero(on)]] = True
        on = on.reshape(-1, 4)
        inserted, state = (on & (letter == 1)).sum(axis=1), (on & (letter != 1)).argmax(axis=1)
        out = {name: [] for name in ("index", "exit", "letters", "role", "lead", "tail", "cost", "illegal", "new_turn")}
        for i in np.flatnonzero(np.isin(block.segment, segments)):
            g, p, copies = block.segment[i], place[i], int(block.copies[i])
            if i > block.starts[g]:
                previous = block.initials[i - 1], turns[i - 1]
            else:
                previous = before.get(g, (None, None))
            edit = letter[p, state[p]]
            lead = _alternating(inserted[p], state[p])
            tail = _alternating(inserted[p + 1], state[p + 1]) if i == block.stops[g] - 1 else []
            own = block.initials[i]
            out["index"].append(i)
            out["exit"].append(int(state[p + 1]))
            out["letters"].append("I" * len(lead) + _LETTERS[edit] + "D" * (copies - 1) + "I" * len(tail))
            out["role"].append(None if edit == 0 else roles[i] if edit == 2 else _ROLE[_NEXT[state[p]]])
            out["lead"].append("".join(f"{r}:\n" for r in lead))
            out["tail"].append("".join(f"\n{r}:" for r in tail))
            out["cost"].append(int((block.delete, 0, block.keep, block.new_role)[edit][i]) + _INSERT * (len(lead) + len(tail)))
            out["illegal"].append(copies - 1 + int(previous[0] is not None and previous[0] + own not in ("su", "ua", "au")))
            out["new_turn"].append(int(turns[i] is not None and turns[i] != previous[1]))
        part = block.table.select(["conv_id", "turn", "h1", "h2", "block", "pos"]).take(pa.array(out.pop("index"), pa.int64()))
        part = part.append_column("entry", pa.array([entry] * len(part), pa.int32())).append_column("exit", pa.array(out.pop("exit"), pa.int32()))
        for name, values in out.items():
            part = part.append_column(name, pa.array(values, pa.int64() if name in ("cost", "illegal", "new_turn") else pa.string()))
        parts.append(part)
    return pa.concat_tables(parts)


def _entries(table: pa.Table) -> pa.Table:
    """The state in which the least path enters each segment of one conversation."""
    rows, state, found = {(r["block"], r["entry"]): r["exit"] for r in table.to_pylist()}, 0, []
    for block in sorted({b for b, _ in rows}):
        found.append((block, state))
        state = rows[block, state]
    return pa.table([table["conv_id"].slice(0, 1).take(pa.array([0] * len(found))), pa.array([b for b, _ in found], pa.int64()),
                     pa.array([s for _, s in found], pa.int32())], ["conv_id", "block", "entered"])


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each conversation's lines, which arrive in order; no conversation is held whole."""
    current, digest, kind = None, None, None

    def done():
        return pa.RecordBatch.from_arrays([pa.array([current[0]], kind), pa.array([digest.hexdigest()])], ["conv_id", "sha256"])

    for batch in batches:
        kind = batch.schema.field("conv_id").type
        for conv, line in zip(batch["conv_id"].to_pylist(), batch["line"].to_pylist()):
            if current != (conv,):
                if current:
                    yield done()
                current, digest = (conv,), hashlib.sha256(line.encode())
            else:
                digest.update(b"\n" + line.encode())
    if current:
        yield done()


def repair_conversations(messages: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Faults and cheapest repair of each conversation.

    ``messages`` has conv_id, turn, role and text; other columns are ignored.
    They are taken by turn, nulls first, then by role, the first 64 characters
    of the text and a hash of it.
    A null role or text counts as one space.  The first fault of a message
    counts: blank (white space only), duplicate (role and text seen earlier in
    the conversation) or truncated (no ``.``, ``!`` or ``?`` at its end).

    Keeping a message costs nothing, a new role 3, deleting it 4, and inserting
    an empty one 3; a truncated message that stays costs 3 more.  Blank and
    duplicate ones must go.  A role is known by its first letter; a message
    without a role cannot be kept as it is.

    Returns conv_id, gaps (missing turn numbers), blank, duplicate, truncated,
    illegal (neighbours that may not follow each other), cost, audit (the
    edits' letters K, R, D and I in order) and repaired_sha256, of the repaired
    messages as lines of role, colon and text.  Conversations that only the
    optional ``conversations`` (conv_id) names have zeros and an empty audit.
    Null conv_ids form one conversation.
    """
    kind = messages.schema["conv_id"].dataType.simpleString()
    role, text = F.coalesce("role", F.lit(" ")), F.coalesce("text", F.lit(" "))
    messages = messages.select("conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"))
    messages = messages.withColumns({"h1": F.xxhash64("role", "text"), "h2": F.xxhash64(F.lit(1), "text", "role")})
    end = F.substring(F.rtrim("text", F.lit(_WHITE)), -1, 1)

    # Equal messages of one turn are counted, so no number of copies makes a task large.
    same = ["conv_id", "h1", "h2"]
    thin = messages.select("turn", "role", F.left("text", F.lit(64)).alias("start"), *same, F.when(end == "", "blank").when(~end.isin(".", "!", "?"), "truncated").alias("end"))
    thin = thin.groupBy("turn", "role", "start", *same, "end").agg(F.count("*").alias("copies"))
    again = thin.groupBy(*same).agg(F.min(F.struct("turn")).alias("first"), F.count("*").alias("turns")).where("turns > 1")
    again = again.select(*[F.col(c).alias(f"again_{c}") for c in same], "first")
    thin = thin.join(again, F.col("conv_id").eqNullSafe(F.col("again_conv_id")) & (F.col("h1") == F.col("again_h1")) & (F.col("h2") == F.col("again_h2")), "left")
    seen = F.col("first").isNotNull() & ~F.col("turn").eqNullSafe(F.col("first.turn"))
    thin = thin.withColumn("fault", F.when(F.col("end") == "blank", "blank").when(seen, "duplicate").otherwise(F.col("end")))

    order = ["conv_id", "turn", "role", "start", "h1", "h2"]
    rows = thin.select(*order, "fault", "copies").repartitionByRange(*order).sortWithinPartitions(*order)
    rows = rows.drop("start").withColumn("pos", F.monotonically_increasing_id())
    rows = settled(rows.withColumn("block", F.shiftright("pos", _BLOCK_BITS)))

    edges = rows.groupBy("block").applyInArrow(_edge_costs, _EDGES.format(kind))
    ends = settled(edges.groupBy("conv_id").applyInArrow(_segment_ends, _ENDS.format(kind)))
    edits = settled(rows.groupBy("block").cogroup(ends.groupBy("block")).applyInArrow(_edits, _EDITS.format(kind)))
    # Where a conversation goes on over several blocks, choose the edits for the state in which each block is entered.
    parted = ends.where("begun or more").select(F.col("conv_id").alias("parted_id"), F.col("block").alias("parted_block"))
    exits = edits.groupBy("conv_id", "block", "entry").agg(F.max_by("exit", "pos").alias("exit"))
    exits = exits.join(parted, F.col("conv_id").eqNullSafe(F.col("parted_id")) & (F.col("block") == F.col("parted_block")), "left_semi")
    entered = exits.groupBy("conv_id").applyInArrow(_entries, f"conv_id {kind}, block long, entered int")
    entered = entered.select(F.col("conv_id").alias("parted_id"), F.col("block").alias("parted_block"), "entered")
    edits = edits.join(entered, F.col("conv_id").eqNullSafe(F.col("parted_id")) & (F.col("block") == F.col("parted_block")), "left")
    edits = settled(edits.where(F.col("entry") == F.coalesce("entered", F.lit(0))).drop("parted_id", "parted_block", "entered"))

    join_sorted = lambda by, text: F.array_join(F.transform(F.sort_array(F.collect_list(F.struct(by, text))), lambda x: x[text]), "")
    audits = edits.groupBy("conv_id", "block").agg(join_sorted("pos", "letters").alias("letters"), *[F.sum(c).alias(c) for c in ("cost", "illegal", "new_turn")],
                                                   F.min("turn").alias("low"), F.max("turn").alias("high"))
    audits = audits.groupBy("conv_id").agg(join_sorted("block", "letters").alias("audit"), F.sum("cost").alias("cost"), F.sum("illegal").alias("illegal"),
                                           (F.max("high") - F.min("low") + 1 - F.sum("new_turn")).alias("gaps"))
    one = F.when(F.col("fault").isin("blank", "duplicate"), F.lit(0)).otherwise(F.lit(1))
    faults = rows.groupBy("conv_id").agg(F.sum(F.when(F.col("fault") == "blank", F.col("copies")).otherwise(0)).alias("blank"),
                                         F.sum(F.when(F.col("fault") == "blank", F.lit(0)).otherwise(F.col("copies") - one)).alias("duplicate"),
                                         F.count_if(F.col("fault") == "truncated").alias("truncated"))

    key = ["conv_id", "turn", "h1", "h2"]
    kept = edits.where("role is not null").select(*[F.col(c).alias(f"kept_{c}") for c in key], "pos", F.col("role").alias("kept_role"), "lead", "tail")
    matches = F.lit(True)
    for c in key:
        matches = matches & F.col(c).eqNullSafe(F.col(f"kept_{c}"))
    lines = messages.dropDuplicates(key).join(kept, matches).select("conv_id", "pos", F.concat("lead", "kept_role", F.lit(":"), "text", "tail").alias("line"))
    lines = lines.unionByName(edits.where("role is null and tail <> ''").select("conv_id", "pos", F.substr("tail", F.lit(2)).alias("line")))
    hashes = lines.repartition("conv_id").sortWithinPartitions("conv_id", "pos").select("conv_id", "line").mapInArrow(_hashed, f"conv_id {kind}, sha256 string")

    parts = [audits, faults, hashes, *([] if conversations is None else [conversations.select("conv_id")])]
    found = parts[0]
    for part in parts[1:]:
        found = found.unionByName(part, allowMissingColumns=True)
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return found.groupBy("conv_id").agg(*[F.coalesce(F.max(c), F.lit(0)).cast("long").alias(c) for c in counts],
                                        F.coalesce(F.max("audit"), F.lit("")).alias("audit"),
                                        F.coalesce(F.max("sha256"), F.sha2(F.lit("").cast("binary"), 256)).alias("repaired_sha256"))
