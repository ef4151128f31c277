"""Repair of broken chat transcripts at the least cost.

A sound transcript has an optional system turn, then user and assistant turns in
alternation, ending with the assistant.  Turns can be kept, given another role,
deleted, and empty ones inserted.  The repair is a weighted interval parse (CYK)
by a grammar in Chomsky normal form.  Its symbols are the first and last role of
what a span of turns becomes; each cell holds a symbol's cheapest (cost, edits),
closed under insertions.  Spans are combined bottom-up by length.  As a symbol
says all that its neighbours need to know, any one cut of a span gives the same
cell as all cuts, so spans double in length, and a long transcript is parsed in
pieces by several tasks.  Only short facts about turns are sorted and parsed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.session import reliable_checkpoint

ROLES = {"u": "user", "a": "assistant"}
#: Initials of neighbouring roles in a sound transcript.
FOLLOWS = ("su", "ua", "au")
#: What a sound transcript can be: nothing, or from user or system to assistant.
SOUND = ("", "ua", "sa")
RELABEL, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
_BLANKS = " \t\n\x0b\x0c\r"

#: Symbol -> its cheapest (cost, edits); the symbol "" is a span that becomes nothing.
Cell = dict[str, tuple[int, str]]

_SYMBOLS = ["", "ss", "su", "sa", "uu", "ua", "au", "aa"]
#: Left symbol -> right symbol -> the symbol of both together.
RULES = {x: {y: x[:1] + y[1:] if x and y else x + y for y in _SYMBOLS if not x or not y or x[1] + y[0] in FOLLOWS} for x in _SYMBOLS}


def join(left: Cell, right: Cell) -> Cell:
    """The cell of two neighbouring spans."""
    out = {}
    for x, (cost, edits) in left.items():
        for y, symbol in RULES[x].items():
            if y in right:
                found = (cost + right[y][0], edits + right[y][1])
                if symbol not in out or found < out[symbol]:
                    out[symbol] = found
    return out


def _with_insertions(cell: Cell) -> Cell:
    """The cell with any number of turns inserted before and after the span."""
    inserted = {"": (0, ""), "uu": (INSERT, "I"), "aa": (INSERT, "I")}
    while (more := join(join(inserted, cell), inserted)) != cell:
        cell = more
    return cell


@lru_cache(None)
def turn_cell(initial: str, fault: str) -> Cell:
    """What one turn can become.  ``fault`` is blank, duplicate, truncated or empty."""
    cell = {"": (DELETE, "D")}
    if fault not in ("blank", "duplicate"):
        extra = TRUNCATED if fault else 0
        cell |= {r + r: (RELABEL + extra, "R") for r in ROLES}
        if initial in ("s", *ROLES):
            cell[initial * 2] = (extra, "K")
    return _with_insertions(cell)


def parse(cells: list[Cell]) -> Cell:
    """The cell of a whole sequence, from spans of doubling length."""
    while len(cells) > 1:
        cells = [join(*cells[i:i + 2]) if i + 1 < len(cells) else cells[i] for i in range(0, len(cells), 2)]
    return cells[0] if cells else {"": (0, "")}


_PIECE = ("at long, copies array<long>, initials string, blank long, duplicate long, truncated long, illegal long, "
          "first_turn long, last_turn long, turns long, cell array<struct<symbol: string, cost: long, edits: string>>")
_REPORT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def _piece(rows: list[dict]) -> dict:
    """Parse the neighbouring turns of one conversation that a task has."""
    cells, count, illegal, before = [], dict.fromkeys(("blank", "duplicate", "truncated", ""), 0), 0, None
    for row in rows:
        initial, fault, copies = row["initial"], row["fault"], row["copies"]
        again = fault if fault in ("blank", "duplicate") else "duplicate"
        cells += [turn_cell(initial, fault), *[turn_cell(initial, again)] * (copies - 1)]
        count[fault] += 1
        count[again] += copies - 1
        illegal += copies - 1 + (before is not None and before + initial not in FOLLOWS)
        before = initial
    turns = sorted({row["turn"] for row in rows} - {None})
    return {"at": rows[0]["at"], "copies": [row["copies"] for row in rows], "initials": f"{rows[0]['initial'] or '?'}{before or '?'}",
            "blank": count["blank"], "duplicate": count["duplicate"], "truncated": count["truncated"], "illegal": illegal,
            "first_turn": turns[0] if turns else None, "last_turn": turns[-1] if turns else None, "turns": len(turns),
            "cell": [{"symbol": symbol, "cost": cost, "edits": edits} for symbol, (cost, edits) in parse(cells).items()]}


def _whole(pieces: list[dict]) -> dict:
    """Join a conversation's pieces: its report, and the turns it has after the repair."""
    cell = parse([{x["symbol"]: (x["cost"], x["edits"]) for x in piece["cell"]} for piece in pieces])
    cost, audit = min(cell[s] for s in SOUND if s in cell)
    known = [p for p in pieces if p["turns"]]
    gaps = 0
    if known:
        shared = sum(a["last_turn"] == b["first_turn"] for a, b in zip(known, known[1:], strict=False))
        gaps = known[-1]["last_turn"] - known[0]["first_turn"] + 1 - sum(p["turns"] for p in known) + shared
    illegal = sum(p["illegal"] for p in pieces) + sum(
        a["initials"][1] + b["initials"][0] not in FOLLOWS for a, b in zip(pieces, pieces[1:], strict=False))
    # A row stands for all its copies, of which only the first can stay.
    sources = (p["at"] + i if copy == 0 else None for p in pieces for i, n in enumerate(p["copies"]) for copy in range(n))
    kept = [(edit, None if edit == "I" else next(sources)) for edit in audit]
    kept = [(edit, at) for edit, at in kept if edit != "D"]
    system = len(kept) % 2  # sound transcripts have an even number of other turns
    turns = [{"at": at, "role": None if edit == "K" else ("user", "assistant")[(i - system) % 2]} for i, (edit, at) in enumerate(kept)]
    return {"gaps": gaps, "illegal": illegal, "cost": cost, "audit": audit, "kept": turns} | {
        fault: sum(p[fault] for p in pieces) for fault in ("blank", "duplicate", "truncated")}


def repair_conversations(rows: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """Find the faults of each conversation and repair it at the least cost.

    Turns are taken by number, those without one first, and equal numbers by role
    and text hash.  A turn is blank (only ASCII white space), a duplicate (its role and text came
    before) or truncated (its last character other than white space is none of
    ``.!?``); the first that holds counts.  Blank and duplicate turns must go.
    Deleting costs 4, a new role 3, an inserted empty turn 3, and a truncated
    turn that stays 3.  Of equally cheap repairs the alphabetically first list of edits wins.

    Returns two tables.  The report has one row per conversation: the id, gaps
    (missing turn numbers), blank, duplicate, truncated, illegal (neighbouring
    roles that may not follow each other), cost, and audit, one letter per edit:
    Keep, Relabel, Delete or Insert.  The other table has the repaired turns:
    the id, place (from 0), role and text.  Null roles and texts count as empty.
    Rows without an id form one conversation.  Other columns are ignored.
    """
    kind = rows.schema[id_col].dataType.simpleString()
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = rows.select(F.col(id_col).alias("id"), F.col(turn_col).cast("long").alias("turn"),
                       F.coalesce(F.col(role_col).cast("string"), F.lit("")).alias("role"), text.alias("text"), F.sha2(text, 256).alias("same"))
    ending = F.right(F.rtrim("text", F.lit(_BLANKS)), F.lit(1))
    key = ["id", "turn", "role", "same"]
    facts = rows.groupBy(*key, ending.alias("ending")).agg(F.count(F.lit(1)).alias("copies"))
    firsts = facts.groupBy("id", "role", "same").agg(F.min(F.struct("turn")).alias("first"))  # a null turn is the least
    equal = F.expr(" and ".join(f"{c} <=> own_{c}" for c in key))
    firsts = firsts.select(*[F.col("first.turn" if c == "turn" else c).alias(f"own_{c}") for c in key])
    facts = facts.join(firsts, equal, "left").select(*facts.columns, F.col("own_same").isNull().alias("seen"))
    fault = (F.when(F.col("ending") == "", "blank").when(F.col("seen"), "duplicate")
             .when(~F.col("ending").isin(".", "!", "?"), "truncated").otherwise(""))
    facts = reliable_checkpoint(
        facts.select(*key, F.substring("role", 1, 1).alias("initial"), fault.alias("fault"), "copies")
        .repartitionByRange(*key).sortWithinPartitions(*key).withColumn("at", F.monotonically_increasing_id()))

    def parse_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sorted_rows = (row for batch in batches for row in batch.to_pylist())
        out = []
        for own, group in groupby(sorted_rows, key=lambda row: row["id"]):
            out.append({"id": own, "piece": _piece(list(group))})
            if len(out) == 1000:
                yield pa.RecordBatch.from_pylist(out, schema=pieces_schema)
                out = []
        yield pa.RecordBatch.from_pylist(out, schema=pieces_schema)

    def join_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist([{"id": row["id"]} | _whole(row["pieces"]) for row in batch.to_pylist()], schema=whole_schema)

    out, whole = f"id {kind}, piece struct<{_PIECE}>", f"id {kind}, {_REPORT}, kept array<struct<at: long, role: string>>"
    pieces_schema, whole_schema = _arrow(rows, out), _arrow(rows, whole)
    pieces = facts.select("id", "at", "turn", "initial", "fault", "copies").mapInArrow(parse_pieces, out)
    solved = reliable_checkpoint(pieces.groupBy("id").agg(F.sort_array(F.collect_list("piece")).alias("pieces"))  # at most one per task
                                 .mapInArrow(join_pieces, whole))

    kept = solved.select("id", F.posexplode("kept").alias("place", "turn")).select("id", "place", "turn.*")
    places = facts.select("at", *[F.col(c).alias(f"own_{c}") for c in key]).join(
        kept.where("at is not null").select("at", "place", F.col("role").alias("new_role")), "at")
    texts = rows.groupBy(*key).agg(F.any_value("text").alias("text"))
    stayed = texts.join(places, equal).select("id", "place", F.coalesce("new_role", "role").alias("role"), "text")
    turns = stayed.unionByName(kept.where("at is null").select("id", "place", "role", F.lit("").alias("text")))
    report = solved.drop("kept")
    return report.withColumnRenamed("id", id_col), turns.withColumnRenamed("id", id_col)


def _arrow(rows: DataFrame, columns: str) -> pa.Schema:
    return rows.sparkSession.createDataFrame([], columns).toArrow().schema


def transcript_digests(turns: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """SHA-256 of each repaired transcript: its turns as ``role:text``, one per
    line.  A transcript is read as a stream and never held as a whole."""
    kind = turns.schema[id_col].dataType.simpleString()
    own = (turns.select(F.col(id_col).alias("id"), "place", F.concat_ws(":", "role", "text").alias("line"))
           .repartition("id").sortWithinPartitions("id", "place"))
    schema = _arrow(turns, f"id {kind}, sha256 string")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines = (line for batch in batches for line in zip(batch["id"].to_pylist(), batch["line"].to_pylist(), strict=True))
        out = []
        for own_id, group in groupby(lines, key=lambda line: line[0]):
            state = hashlib.sha256(next(group)[1].encode())
            for _, line in group:
                state.update(b"\n" + line.encode())
            out.append({"id": own_id, "sha256": state.hexdigest()})
            if len(out) == 1000:
                yield pa.RecordBatch.from_pylist(out, schema=schema)
                out = []
        yield pa.RecordBatch.from_pylist(out, schema=schema)

    return own.mapInArrow(digest, f"id {kind}, sha256 string").withColumnRenamed("id", id_col)
