"""Removal of frequent lines against a plain count over all lines."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest

from clinicflow.llm import queries
from clinicflow.llm.line_runs import LineRuns, remove_frequent_lines

DOCS = "doc_id long, text string, line string, n_lines string"
ENDS = re.compile(r"^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$")


def key(line: str) -> str:
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in ENDS.sub("", line))


def expected(rows, min_docs=3, min_length=20) -> list[tuple]:
    holders = defaultdict(set)
    rank = lambda doc_id: -(1 << 63) if doc_id is None else doc_id
    for doc_id, text, *_ in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(rank(doc_id))
    out = []
    for doc_id, text, *_ in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < min_length or len(holders[key(x)]) < min_docs
                or max(holders[key(x)]) == rank(doc_id)]
        out.append((doc_id, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(out, key=str)


def made_up_rows(n: int) -> list[tuple]:
    """Made-up documents that share lines in several spellings, with odd ones among them."""
    draw = random.Random(3)
    lines = [f"line number {i} that some documents share é" for i in range(40)] + ["short", "", "  ", "ÉCOLE " * 5, "école " * 5]
    ways = [str, str.upper, lambda x: f" \t{x}\r", lambda x: x.replace("e", "E"), lambda x: f" {x}"]
    rows = [(i * 3, "\n".join(draw.choice(ways)(draw.choice(lines)) for _ in range(draw.randrange(9))), "x", "y") for i in range(n)]
    same = "every document of this kind holds this line"
    rows += [(None, same, None, None), (None, None, None, None), (9000, None, "", ""), (9001, "", "", ""), (9002, "\n\n", "", "")]
    rows += [(9003, f"{same}\nalone in this document, but for its repeats\n" * 2000, "", "")] + [(5, same, "", "")] * 3
    return rows + [(9100 + i, same, None, None) for i in range(50)]


@pytest.mark.parametrize("batches, fan_in", [(1, 2), (5, 2)])
def test_equals_a_plain_count(spark, batches, fan_in):
    rows = made_up_rows(150)
    got = remove_frequent_lines(spark.createDataFrame(rows, DOCS), batches=batches, fan_in=fan_in)
    assert got.columns == ["doc_id", "text", "line", "n_lines", "n_dropped"]
    assert sorted(((r.doc_id, r.n_lines, r.n_dropped, r.text) for r in got.collect()), key=str) == expected(rows)


def test_nothing_and_empty_tables(spark):
    assert remove_frequent_lines(spark.createDataFrame([], DOCS)).count() == 0
    one = remove_frequent_lines(spark.createDataFrame([(None, None, None, None)], DOCS)).collect()
    assert [(r.doc_id, r.text, r.n_lines, r.n_dropped) for r in one] == [(None, "", 1, 0)]


def test_known_lines_are_not_recorded_again(spark, scratch):
    runs = LineRuns(spark, scratch, min_docs=2, fan_in=3)
    for batch in ([(b"a", 5), (b"a", 4), (b"b", 5)], [(b"a", 3), (b"b", 3)], [(b"a", 2), (b"b", 1), (b"c", 1)], [(b"c", 0)]):
        runs.add(spark.createDataFrame(batch, "line binary, doc long"))
    assert [len(level) for level in runs.levels] == [1, 1]
    # The third batch no longer counts for a and b: they were known from two documents by then.
    assert {(bytes(r.line), r.docs, r.keeper.doc) for r in runs.frequent().collect()} == {(b"a", 2, 5), (b"b", 2, 5), (b"c", 2, 1)}
    runs.close()


def test_every_column_of_the_query(spark, scratch):
    rows = made_up_rows(60)
    spark.createDataFrame(rows, DOCS).write.parquet(f"{scratch}/documents.parquet")
    got = sorted(map(tuple, queries.frequent_line_removal(spark, scratch).collect()), key=str)
    assert got == sorted(((d, n, k, hashlib.sha256(t.encode()).hexdigest()) for d, n, k, t in expected(rows)), key=str)
