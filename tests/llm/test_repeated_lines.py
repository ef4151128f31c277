"""Removal of shared lines against a plain version."""

import random
from collections import defaultdict

from pricelens.llm.repeated_lines import drop_repeated_lines

BLANKS = " \t\n\x0b\x0c\r"


def _key(line):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(BLANKS))


def _plain(rows):
    holders = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            holders[_key(line)].add(doc_id)
    out = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(_key(x)) < 40 or len(holders[_key(x)]) < 5
                or doc_id is not None and doc_id == max(d for d in holders[_key(x)] if d is not None)]
        out.append((doc_id, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return out


def _found(spark, rows):
    docs = spark.createDataFrame([(*r, "x", "x") for r in rows], "doc_id long, text string, id string, line string")
    return [tuple(r) for r in drop_repeated_lines(docs).collect()]


def _sorted(rows):
    return sorted(rows, key=lambda r: (r[0] is None, r))


def test_equals_a_plain_version(spark):
    rng = random.Random(4)
    shared = ["All rights reserved by the authors of this text.", "é" * 40, "ß" * 39, "short line", "", " " * 50,
              "Everyone may copy this text as often as they like."]
    styles = [str, str.upper, lambda x: f"\t {x} \r", lambda x: x + "\x0b"]
    rows = [(i, "\n".join(rng.choice(styles)(rng.choice([*shared, f"own line {i} " * 5])) for _ in range(rng.randrange(12))))
            for i in range(60)]
    rows += [(100, None), (101, ""), (102, "\n\n"), rows[3], rows[3], (5, shared[0]), (None, shared[0]), (None, f"x\n{shared[1]}")]
    rows += [(103, "\n".join([shared[0], "a"] * 3000))]
    assert _sorted(_found(spark, rows)) == _sorted(_plain(rows))


def test_line_needs_enough_documents_not_enough_copies(spark):
    line = "This sentence has more than forty characters."
    rows = [(i, f"{line}\n{line}") for i in range(4)]
    assert {r[2] for r in _found(spark, rows)} == {0}
    assert sorted((r[0], r[2]) for r in _found(spark, [*rows, (9, line)])) == [(0, 2), (1, 2), (2, 2), (3, 2), (9, 0)]


def test_no_documents(spark):
    assert _found(spark, []) == []
