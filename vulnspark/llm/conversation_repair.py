"""Find faults in conversations and repair them with the cheapest edits.

A conversation is the rows of one ``conv_id`` by turn (nulls first), then role
and a hash of the text.  Its turns should be an optional system turn, then
pairs of a user and an assistant turn.  A turn is *blank* without a visible
character, a *duplicate* if an earlier one has its role and text, and
*truncated* if its last visible character ends no sentence; the first of these
counts.  Turns are kept, given another role, deleted or inserted; blank ones and
duplicates have to go.

The cheapest edits follow from cost vectors that run from a conversation's end
to its start (see ``role_order``).  Conversations may be of any length, so the
work is dealt out by place, not by conversation:

1. Rows without their texts are sorted and cut into even ranges.  Most
   conversations lie in one range, some in two, a very long one in many.
2. The parts of the latter start from a speculative vector, all at once.
   Where the next part turns out to begin with a vector that differs by more
   than a constant, the part is computed again, until none changes.
3. Each part also tells where it leads from each state.  Putting these answers
   in a row gives every part its first state, and all edits are traced at once.

The driver sees two rows for each range at most.

Null roles and texts count as one space: a null text is blank, a null role fits
nowhere.  Repeated rows are duplicates.  Other columns are ignored, an empty
table gives an empty one, and texts may have any length.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vulnspark.llm import role_order
from vulnspark.llm.role_order import COSTS, DELETE, END, INSERT, KEEP, REROLE, START, UNFINISHED
from vulnspark.llm.tables import same, stored

VISIBLE = r"[^\x20\x09-\x0D]"
SPACE = r"\x20\x09-\x0D"

BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"

RANGE_BITS = 33
"""monotonically_increasing_id has the number of the range above these bits."""

EDITS = "range long, place long, conv_id {id}, key long, fault string, edit string, role string, opened array<string>, closed array<string>"

REPORT = (
    "conv_id {id}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
)
ORDERED_PAIRS = {"su", "ua", "au"}


def _prepared(conversations: DataFrame) -> DataFrame:
    """conv_id, turn, role, text and a key that tells the rows of a conversation apart."""
    role, text = (F.coalesce(name, F.lit(" ")).alias(name) for name in ("role", "text"))
    return conversations.select("conv_id", "turn", role, text).withColumn("key", F.xxhash64("turn", "role", "text"))


def _in_order(rows: DataFrame) -> DataFrame:
    """The different rows of all conversations in order, without their texts.

    ``turn_code`` is what the search for edits needs to know of a row.
    """
    faults = F.when(~F.col("text").rlike(VISIBLE), BLANK).when(
        ~F.col("text").rlike(rf"[.!?][{SPACE}]*\z"), TRUNCATED
    )
    said = F.xxhash64("role", "text")
    narrow = rows.select("conv_id", "turn", "role", "key", said.alias("said"), faults.alias("fault")).distinct()
    # Nulls come first, as they do among the turns of a conversation.
    order = F.struct(F.col("turn").isNotNull().alias("numbered"), "turn")
    firsts = narrow.groupBy(F.col("conv_id").alias("of_conv"), F.col("said").alias("of_said")).agg(F.min(order).alias("first"))
    joined = narrow.join(firsts, same(narrow, firsts, {"conv_id": "of_conv", "said": "of_said"}))
    repeated = (F.col("fault").isNull() | (F.col("fault") != BLANK)) & (order != F.col("first"))
    known = joined.select(
        "conv_id", "turn", "role", "key", F.when(repeated, DUPLICATE).otherwise(F.col("fault")).alias("fault")
    )
    keys = ["conv_id", F.asc_nulls_first("turn"), "role", "key"]
    ranges = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = known.repartitionByRange(ranges, *keys).sortWithinPartitions(*keys)
    place = F.monotonically_increasing_id()
    return stored(ordered.select("*", place.alias("place"))).withColumn("range", F.shiftright("place", RANGE_BITS))


def _codes(table: pa.Table | pa.RecordBatch) -> list[int]:
    kinds = {None: role_order.FINE, TRUNCATED: role_order.TRUNCATED, BLANK: role_order.UNWANTED, DUPLICATE: role_order.UNWANTED}
    roles, faults = table.column("role").to_pylist(), table.column("fault").to_pylist()
    return [role_order.code(role[:1], kinds[fault]) for role, fault in zip(roles, faults)]


def _survey(table: pa.Table) -> pa.Table:
    """First vector of a part of a conversation, and the last state for each first one."""
    table = table.sort_by("place")
    turns = _codes(table)
    costs = role_order.vectors(turns, tuple(table.column("after")[0].as_py()))
    leads = [role_order.follow(turns, costs, state) for state in range(4)]
    return pa.table({"range": table.column("range")[:1], "first": [list(costs[0])], "leads": [leads]})


def _chains(ordered: DataFrame) -> list[tuple[object, list[int]]]:
    """Conversations that lie in several ranges, each with these ranges in order."""
    ends = ordered.groupBy("range").agg(F.min(F.struct("conv_id")).alias("low"), F.max(F.struct("conv_id")).alias("high"))
    chains: list[tuple[object, list[int]]] = []
    last = None
    for row in sorted(ends.collect(), key=lambda r: r["range"]):
        low, high = row["low"][0], row["high"][0]
        if last is not None and last[0] == low:
            if not chains or chains[-1][0] != low or chains[-1][1][-1] != last[1]:
                chains.append((low, [last[1]]))
            chains[-1][1].append(row["range"])
        last = (high, row["range"])
    return chains


def _joints(ordered: DataFrame) -> dict[tuple[int, object], tuple[int, role_order.Vector, bool]]:
    """First state, last vector and whether it is the last part, for each part of a long conversation."""
    chains = _chains(ordered)
    after = {(part, conv): END for conv, parts in chains for part in parts}
    found: dict[tuple[int, object], tuple[role_order.Vector, list[int]]] = {}
    changed = dict(after)
    kind = ordered.schema["conv_id"].dataType.simpleString()
    while changed:
        todo = ordered.sparkSession.createDataFrame(
            [(part, conv, list(vector)) for (part, conv), vector in changed.items()], f"of_range long, of_conv {kind}, after array<long>"
        )
        # At most two rows for each range, so small whatever the input.
        rows = ordered.join(F.broadcast(todo), same(ordered, todo, {"range": "of_range", "conv_id": "of_conv"}))
        parts = rows.groupBy("range", "of_conv").applyInArrow(
            lambda key, table: _survey(table).append_column("conv_id", pa.array([key[1].as_py()], table.schema.field("of_conv").type)),
            f"range long, first array<long>, leads array<long>, conv_id {kind}",
        )
        found |= {(row["range"], row["conv_id"]): (tuple(row["first"]), row["leads"]) for row in parts.collect()}
        changed = {}
        for conv, ranges in chains:
            for part, following in zip(ranges, ranges[1:]):
                if after[part, conv] != found[following, conv][0]:
                    after[part, conv] = changed[part, conv] = found[following, conv][0]
    joints = {}
    for conv, ranges in chains:
        state = START
        for part in ranges:
            joints[part, conv] = (state, after[part, conv], part == ranges[-1])
            state = found[part, conv][1][state]
    return joints


def find_edits(ordered: DataFrame) -> DataFrame:
    """The edit of each row that ``_in_order`` returns, by conv_id and key.

    ``edit`` is K, R or D, ``role`` the role of a row that stays, and
    ``opened`` and ``closed`` are the roles of turns inserted before and after.
    """
    joints = _joints(ordered)
    schema = EDITS.format(id=ordered.schema["conv_id"].dataType.simpleString())

    def trace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)
        if not sum(map(len, held)):
            return
        table = pa.Table.from_batches(held).combine_chunks()
        turns, convs, roles = _codes(table), table.column("conv_id").to_pylist(), table.column("role").to_pylist()
        part = table.column("range")[0].as_py()
        edits, names, opened, closed = [], [], [], []
        first = 0
        while first < len(turns):
            last = first + 1
            while last < len(turns) and convs[last] == convs[first]:
                last += 1
            state, end, ends_here = joints.get((part, convs[first]), (START, END, True))
            costs = role_order.vectors(turns[first:last], end)
            for i in range(first, last):
                count, letter, then = role_order.choose(state, turns[i], costs[i - first + 1])
                edits.append(letter)
                names.append({KEEP: roles[i], REROLE: role_order.ROLES.get(then)}.get(letter))
                opened.append(role_order.inserted_roles(state, count))
                closed.append([])
                state = then
            if ends_here:
                closed[-1] = role_order.inserted_roles(state, role_order.missing_at_end(state))
            first = last
        listed = pa.list_(pa.string())
        arrays = [*(table.column(name).combine_chunks() for name in ("range", "place", "conv_id", "key", "fault"))]
        arrays += [pa.array(edits, pa.string()), pa.array(names, pa.string()), pa.array(opened, listed), pa.array(closed, listed)]
        fields = ["range", "place", "conv_id", "key", "fault", "edit", "role", "opened", "closed"]
        result = pa.table(dict(zip(fields, arrays)))
        yield from result.to_batches(max_chunksize=10_000)

    return ordered.select("range", "place", "conv_id", "key", "fault", F.col("role")).mapInArrow(trace, schema)


def edited_rows(conversations: DataFrame) -> DataFrame:
    """Every row with its fault and edit.

    Columns: conv_id, turn, role and text as given (nulls as one space), place
    (the order of the rows of a conversation; equal for copies, of which all but
    the first are deleted), fault, edit, new_role, opened and closed.
    """
    rows = _prepared(conversations)
    edits = find_edits(_in_order(rows)).withColumnRenamed("role", "new_role").drop("range")
    joined = rows.join(edits, same(rows, edits, {"conv_id": "conv_id", "key": "key"}))
    return joined.select(rows["conv_id"], "turn", "role", "text", "place", "fault", "edit", "new_role", "opened", "closed")


def repaired(conversations: DataFrame) -> DataFrame:
    """The repaired conversations: conv_id, position (place, then part of it), role and text.

    Inserted turns have an empty text.
    """
    rows = edited_rows(conversations).dropDuplicates(["conv_id", "place"])

    def added(names: str):
        return F.transform(names, lambda role: F.struct(role.alias("role"), F.lit("").alias("text")))

    own = F.when(F.col("edit") != DELETE, F.array(F.struct(F.col("new_role").alias("role"), "text"))).otherwise(F.array())
    turns = F.concat(added("opened"), own, added("closed"))
    return rows.select("conv_id", "place", F.posexplode(turns).alias("part", "turn")).select(
        "conv_id", F.struct("place", "part").alias("position"), "turn.role", "turn.text"
    )


class _Report:
    """What is known of one conversation after some of its rows, in order."""

    def __init__(self) -> None:
        self.faults = {BLANK: 0, DUPLICATE: 0, TRUNCATED: 0}
        self.illegal = self.cost = self.turns = 0
        self.low = self.high = self.place = None
        self.initial: str | None = None
        self.audit: list[str] = []
        self.sha, self.begun = hashlib.sha256(), False

    def line(self, role: str, text: str) -> None:
        self.sha.update(f"{chr(10) * self.begun}{role}:{text}".encode())
        self.begun = True

    def insert(self, roles: list[str]) -> None:
        for role in roles:
            self.audit.append(INSERT)
            self.line(role, "")

    def add(self, turn, initial, place, fault, edit, role, text, opened) -> None:
        if turn is not None and turn != self.high:
            self.low = turn if self.low is None else self.low
            self.high, self.turns = turn, self.turns + 1
        if self.initial is not None and self.initial + initial not in ORDERED_PAIRS:
            self.illegal += 1
        if place == self.place:  # a copy of the row before
            fault, edit, opened = (fault if fault == BLANK else DUPLICATE), DELETE, []
        self.initial, self.place = initial, place
        if fault:
            self.faults[fault] += 1
        self.insert(opened)
        self.audit.append(edit)
        self.cost += UNFINISHED * (fault == TRUNCATED and edit != DELETE)
        if edit != DELETE:
            self.line(role, text)

    def values(self) -> tuple:
        gaps = self.high - self.low + 1 - self.turns if self.turns else 0
        audit = "".join(self.audit)
        cost = self.cost + sum(audit.count(letter) * cost for letter, cost in COSTS.items())
        return gaps, *self.faults.values(), self.illegal, cost, audit, self.sha.hexdigest()


def conversation_reports(conversations: DataFrame) -> DataFrame:
    """Faults, edits and a checksum of the repaired turns of each conversation.

    ``gaps`` are turn numbers missing between the first and the last, ``illegal``
    counts neighbours whose roles don't follow each other, ``audit`` has the
    initials of all edits (Keep, Rerole, Delete, Insert) in order.

    A checksum has to read its conversation in order, so the sorted rows of a
    conversation stream through one task, which keeps no text.
    """
    rows = edited_rows(conversations)
    initial = F.substring("role", 1, 1).alias("initial")
    text = F.when(F.col("edit") != DELETE, F.col("text")).alias("text")
    columns = ["turn", initial, "place", "fault", "edit", "new_role", text, "opened", "closed"]
    ordered = rows.select("conv_id", *columns).repartition("conv_id").sortWithinPartitions("conv_id", "place")
    kind = rows.schema["conv_id"].dataType.simpleString()

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, state, closing, ended = None, None, [], []

        def finish() -> tuple:
            state.insert(closing)
            return conv, *state.values()

        def batch(rows: list[tuple], like: pa.DataType) -> pa.RecordBatch:
            whole, text = [pa.int64()] * 6, [pa.string()] * 2
            return pa.RecordBatch.from_arrays(
                [pa.array(values, kind) for values, kind in zip(zip(*rows), [like, *whole, *text])],
                names=["conv_id", "gaps", BLANK, DUPLICATE, TRUNCATED, "illegal", "cost", "audit", "repaired_sha256"],
            )

        for piece in batches:
            like = piece.schema.field("conv_id").type
            for of, *row, closed in zip(*(column.to_pylist() for column in piece.columns)):
                if state is None or of != conv:
                    if state is not None:
                        ended.append(finish())
                    conv, state = of, _Report()
                state.add(*row)
                closing = closed
            if ended:
                yield batch(ended, like)
                ended = []
        if state is not None:
            yield batch([finish()], like)

    return ordered.mapInArrow(report, REPORT.format(id=kind))
