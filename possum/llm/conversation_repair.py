"""Cheapest repairs of conversations whose turns got lost, repeated or cut off.

A sound conversation is an optional system turn, then user and assistant turns
in alternation, user first. Faulty ones are edited row by row: K keeps a row, R
gives it the other role, D deletes it, and I inserts an empty turn before it.

What an edit may do depends only on a row's role and fault, so a conversation
shrinks to a signature of one letter a row. Signatures of all conversations are
sorted by their ends and walked as one word graph in which equal endings share
their nodes. For every node and every state of the grammar, the cost to go and
the best edits from there on are worked out once, whatever the number of
conversations that pass through it.

Signatures are cut every ``PIECE_ROWS`` rows, and pieces are linked by the
grammar states in which one ends and the next begins. So a conversation of any
length needs no more memory than a piece of it. Its repaired text is a single
digest, hence read in order by one task.
"""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from possum.llm.components import settle

PIECE_ROWS = 256
SPACES = " \t\n\v\f\r"

# Grammar states: nothing yet, after system, after user, after assistant. A conversation may end in the first and last.
START, SYSTEM, USER, ASSISTANT, END = range(5)
AFTER = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
FOLLOWS = {START: "su", SYSTEM: "u", USER: "a", ASSISTANT: "u"}
ROLES = {"u": "user", "a": "assistant"}
REROLE, DELETE, INSERT, CUT_OFF = 3, 4, 3, 3

# Letters of a signature: a row's role initial (x for any other), in upper case if its text is cut off; d must go.
GONE, ENDS, GOES_ON = "d", "$", "+"


def spoken(state: int) -> str:
    """The role initial that an inserted or changed row gets in a grammar state."""
    return "a" if state == USER else "u"


def _edits(letter: str, state: int) -> list[tuple[int, str, int]]:
    """Cost, edits and next state of every way to deal with one row."""
    found, cost, inserted = [], 0, ""
    extra = CUT_OFF if letter.isupper() else 0
    for _ in range(3):  # with two inserted turns every state has been reached
        found.append((cost + DELETE, inserted + "D", state))
        if letter != GONE:
            found.append((cost + REROLE + extra, inserted + "R", AFTER[spoken(state)]))
            if letter.lower() in FOLLOWS[state]:
                found.append((cost + extra, inserted + "K", AFTER[letter.lower()]))
        state, cost, inserted = AFTER[spoken(state)], cost + INSERT, inserted + "I"
    return found


EDITS = {letter: [_edits(letter, state) for state in range(END)] for letter in "suaxSUAX" + GONE}
# What is left to do after the last row of a piece, by state: state reached -> (cost, edits).
AFTER_ALL = {
    ENDS: [{END: (0, "")}, {END: (2 * INSERT, "II")}, {END: (INSERT, "I")}, {END: (0, "")}],
    GOES_ON: [{state: (0, "")} for state in range(END)],
}

Node = list[dict[int, tuple[int, str]]]


def before(letter: str, rest: Node) -> Node:
    """The node of a row in front of ``rest``; of equally cheap edits, the first in ASCII order."""
    node: Node = []
    for ways in EDITS[letter]:
        best: dict[int, tuple[int, str]] = {}
        for cost, edits, state in ways:
            for reached, (more, later) in rest[state].items():
                way = (cost + more, edits + later)
                if reached not in best or way < best[reached]:
                    best[reached] = way
        node.append(best)
    return node


def walk_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Best edits of each piece from every grammar state; pieces come sorted by their reversed signature."""
    path: list[Node] = []  # one node for each letter of the ending at hand
    ending = ""
    for batch in batches:
        found = []
        for signature in batch.column("ending").to_pylist():
            shared = 0
            while shared < min(len(ending), len(signature)) and ending[shared] == signature[shared]:
                shared += 1
            del path[shared:]
            for letter in signature[shared:]:
                path.append(before(letter, path[-1]) if path else AFTER_ALL[letter])
            ending = signature
            found.append([{"start": a, "reached": b, "cost": c, "edits": e} for a, ways in enumerate(path[-1]) for b, (c, e) in ways.items()])
        yield pa.RecordBatch.from_arrays([batch.column("conv_id"), batch.column("piece"), pa.array(found, _WAYS)], ["conv_id", "piece", "ways"])


_WAYS = pa.list_(pa.struct([("start", pa.int32()), ("reached", pa.int32()), ("cost", pa.int64()), ("edits", pa.string())]))
_PLANS = pa.list_(pa.struct([("cost", pa.int64()), ("edits", pa.string())]))


def link_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each piece and the state before it, the edits that are best for the whole rest; last pieces come first."""
    ahead = [0] * (END + 1)
    for batch in batches:
        found = []
        for ways in batch.column("ways").to_pylist():
            if ways[0]["reached"] == END:
                ahead = [0] * (END + 1)
            best = [min((w["cost"] + ahead[w["reached"]], w["edits"]) for w in ways if w["start"] == state) for state in range(END)]
            ahead = [cost for cost, _ in best]
            found.append([{"cost": cost, "edits": edits} for cost, edits in best])
        yield pa.RecordBatch.from_arrays([batch.column("conv_id"), batch.column("piece"), pa.array(found, _PLANS)], ["conv_id", "piece", "plans"])


class _Repair:
    """One conversation while its rows go by."""

    def __init__(self, name) -> None:
        self.name, self.plans, self.state = name, deque(), START
        self.edits, self.at, self.done, self.cost = "", 0, [], None
        self.digest, self.empty = hashlib.sha256(), True

    def say(self, role: str, text: str) -> None:
        self.digest.update(f"{'' if self.empty else chr(10)}{role}:{text}".encode())
        self.empty = False

    def insert(self) -> None:
        while self.edits[self.at:self.at + 1] == "I":
            initial = spoken(self.state)
            self.say(ROLES[initial], "")
            self.state, self.at = AFTER[initial], self.at + 1

    def row(self, role: str, text: str) -> None:
        if self.at == len(self.edits):
            plan = self.plans.popleft()[self.state]
            self.cost = plan["cost"] if self.cost is None else self.cost
            self.edits, self.at = plan["edits"], 0
            self.done.append(self.edits)
        self.insert()
        edit, self.at = self.edits[self.at], self.at + 1
        if edit != "D":
            role = ROLES[spoken(self.state)] if edit == "R" else role
            self.say(role, text)
            self.state = AFTER[role[0]]

    def result(self) -> dict:
        self.insert()
        return {"conv_id": self.name, "cost": self.cost, "audit": "".join(self.done), "repaired_sha256": self.digest.hexdigest()}


def replay_edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Apply the edits to rows in order; the plans of a piece come before its first row."""
    open_one = None
    schema = None
    for batch in batches:
        schema = pa.schema([batch.schema.field("conv_id"), ("cost", pa.int64()), ("audit", pa.string()), ("repaired_sha256", pa.string())])
        out = []
        for name, plans, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "plans", "role", "text"))):
            if open_one is None or name != open_one.name:
                if open_one is not None:
                    out.append(open_one.result())
                open_one = _Repair(name)
            if plans is not None:
                open_one.plans.append(plans)
            else:
                open_one.row(role, text)
        yield pa.RecordBatch.from_pylist(out, schema=schema)
    if open_one is not None:
        yield pa.RecordBatch.from_pylist([open_one.result()], schema=schema)


def _with_faults(rows: DataFrame) -> DataFrame:
    """One narrow row per turn: its place, its first fault and its letter."""
    said = F.rtrim(F.col("text"), F.lit(SPACES))
    narrow = rows.select("conv_id", "turn", "role", "digest", (said == "").alias("blank"), (~F.right(said, F.lit(1)).isin(*".!?")).alias("cut"))
    copies = Window.partitionBy("conv_id", "role", "digest").orderBy("turn")
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "digest")
    initial = F.substring("role", 1, 1)
    fault = F.when(F.col("blank"), "blank").when(F.col("copy") > 1, "duplicate").when(F.col("cut"), "truncated").otherwise("none")
    letter = F.when(initial.isin(*AFTER), initial).otherwise("x")
    return narrow.withColumn("copy", F.row_number().over(copies)).select(
        "conv_id", "turn", "role", "digest", F.row_number().over(order).alias("place"), fault.alias("fault"),
        F.concat(F.lag(initial).over(order), initial).alias("pair"), (~F.col("turn").eqNullSafe(F.lag("turn").over(order))).alias("new_turn"),
        F.when(fault.isin("blank", "duplicate"), GONE).when(fault == "truncated", F.upper(letter)).otherwise(letter).alias("letter"),
    )


def repair_conversations(conversations: DataFrame, every: DataFrame | None = None) -> DataFrame:
    """Faults of each conversation and its cheapest repair.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``. Rows are
    taken by turn, those without one first; at the same turn by role and then in
    a fixed order in which equal rows are neighbours. A row is blank, a duplicate
    (role and text seen before) or truncated (it does not end in ``.``, ``!`` or
    ``?``), whichever comes first. NULL roles and texts count as empty; roles
    that do not begin with s, u or a fit nowhere.

    Keeping a row is free, another role and an inserted turn cost 3 each, a
    deletion costs 4, and a truncated row that stays 3. Blank rows and duplicates
    must go. Returns ``gaps`` (missing turn numbers), counts of ``blank``,
    ``duplicate`` and ``truncated`` rows, ``illegal`` neighbours, ``cost``, the
    edits as ``audit`` and the digest of the repaired ``role:text`` lines.

    Conversations that only ``every`` lists have no rows: all counts are 0, the
    audit is empty and the digest is that of an empty text. Without it, an
    empty table gives an empty result.
    """
    empty = lambda c: F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c)
    rows = conversations.select("conv_id", F.col("turn").cast("long").alias("turn"), empty("role"), empty("text"))
    rows = rows.withColumn("digest", F.unhex(F.sha2("text", 256)))
    count = lambda name, condition: F.count_if(condition).alias(name)
    pieces = _with_faults(rows).groupBy("conv_id", ((F.col("place") - 1) / PIECE_ROWS).cast("int").alias("piece")).agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("place", "letter"))), lambda r: r["letter"]), "").alias("letters"),
        F.min(F.struct("place", "turn", "role", "digest")).alias("first"), F.min("turn").alias("low"), F.max("turn").alias("high"),
        count("turns", F.col("new_turn") & F.col("turn").isNotNull()), *[count(f, F.col("fault") == f) for f in ("blank", "duplicate", "truncated")],
        count("illegal", ~F.col("pair").isin("su", "ua", "au")),
    ).transform(settle)
    sums = pieces.groupBy("conv_id").agg(
        F.coalesce(F.max("high") - F.min("low") + 1 - F.sum("turns"), F.lit(0)).alias("gaps"),
        *[F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated", "illegal")],
    )
    follows = F.lead("piece").over(Window.partitionBy("conv_id").orderBy("piece"))
    id_type = conversations.schema["conv_id"].dataType.simpleString()
    ways = (
        pieces.select("conv_id", "piece", F.concat(F.when(follows.isNull(), ENDS).otherwise(GOES_ON), F.reverse("letters")).alias("ending"))
        .repartitionByRange("ending", "conv_id", "piece").sortWithinPartitions("ending")
        .mapInArrow(walk_signatures, f"conv_id {id_type}, piece int, ways array<struct<start:int,reached:int,cost:long,edits:string>>")
    )
    plans = (
        ways.repartition("conv_id").sortWithinPartitions("conv_id", F.desc("piece"))
        .mapInArrow(link_pieces, f"conv_id {id_type}, piece int, plans array<struct<cost:long,edits:string>>")
    )
    starts = pieces.select(F.col("conv_id").alias("id"), F.col("piece").alias("number"), "first")
    planned = plans.join(starts, F.col("conv_id").eqNullSafe(F.col("id")) & (F.col("piece") == F.col("number"))).select(
        "conv_id", "first.turn", "first.role", "first.digest", "piece", "plans", F.lit(None).cast("string").alias("text")
    )
    both = planned.unionByName(rows.withColumn("piece", F.lit((1 << 31) - 1)), allowMissingColumns=True)
    repaired = both.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "digest", "piece").mapInArrow(
        replay_edits, f"conv_id {id_type}, cost long, audit string, repaired_sha256 string"
    )
    sums = sums.withColumnRenamed("conv_id", "id")
    found = repaired.join(sums, F.col("conv_id").eqNullSafe(F.col("id"))).select("conv_id", *_RESULT)
    if every is None:
        return found
    names = every.select(F.col("conv_id").alias("id")).distinct()
    filled = {"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
    result: list[Column] = [F.coalesce(F.col(c), F.lit(filled.get(c, 0))).alias(c) for c in _RESULT]
    return names.join(found, F.col("id").eqNullSafe(F.col("conv_id")), "left").select(F.col("id").alias("conv_id"), *result)


_RESULT = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256")
