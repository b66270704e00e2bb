"""Duplicate accounts against a comparison of all accounts with each other."""

from __future__ import annotations

import datetime as dt
import random
import re

import pytest

from clinicflow.operators.similar import own_pieces, similar_pairs, sought_pieces
from clinicflow.plans.accounts import duplicate_accounts


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def agreements(a, b) -> int:
    names = [" ".join(x[1].lower().split()) if x[1] is not None else None for x in (a, b)]
    phones = [re.sub("[^0-9]", "", x[2] or "")[-10:] for x in (a, b)]
    close = None not in names and 5 * distance(*names) <= max(map(len, names))
    return close + (phones[0] == phones[1] != "") + (a[3] == b[3] is not None)


def expected(rows) -> list[tuple]:
    links = {r[0]: {} for r in rows}
    for i, a in enumerate(rows):
        for b in rows[:i]:
            if (n := agreements(a, b)) > 1:
                links[a[0]][b[0]] = links[b[0]][a[0]] = n
    out, seen = [], set()
    for start in sorted(links):
        group, todo = set(), [start] if links[start] and start not in seen else []
        while todo:
            if (x := todo.pop()) not in group:
                group.add(x)
                todo += links[x]
        seen |= group
        out += [(x, min(group), len(group), max(links[x].values())) for x in group]
    return sorted(out)


def altered(draw: random.Random, text: str, edits: int) -> str:
    for _ in range(edits):
        i = draw.randrange(len(text) + 1)
        text = draw.choice([text[:i] + text[i + 1:], text[:i] + draw.choice("abé ") + text[i:], text[:i] + draw.choice("xyz") + text[i + 1:]])
    return text


def test_equals_a_comparison_of_all_accounts(spark):
    draw = random.Random(8)
    people = [("".join(draw.choice("abcd ") for _ in range(draw.randrange(1, 25))), f"+99 {draw.randrange(60)}-12345678", dt.date(1990, 1, draw.randrange(1, 29)))
              for _ in range(120)] + [(None, None, None), ("", "-", dt.date(1990, 1, 1)), ("x" * 300, "7", dt.date(1990, 1, 2))]
    rows = []  # made-up accounts, several a person
    for i in range(450):
        name, phone, born = draw.choice(people)
        if name:
            name = altered(draw, draw.choice([name, name.upper(), f" {name}  "]), draw.choice([0, 0, 1, 3]))
        rows.append((f"u{i}", name, draw.choice([phone, phone and phone.replace("-", " "), None]), draw.choice([born, born, None])))
    got = duplicate_accounts(spark.createDataFrame(rows, "id string, full_name string, phone string, date_of_birth date"))
    assert sorted(map(tuple, got.collect())) == expected(rows)
    assert duplicate_accounts(got.limit(0).selectExpr("user_id id", "user_id full_name", "user_id phone", "null::date date_of_birth")).count() == 0


@pytest.mark.parametrize("share", [3, 5])
def test_texts_within_reach_share_a_piece(share):
    draw = random.Random(4)
    met = 0
    for _ in range(20_000):
        a = "".join(draw.choice("ab") for _ in range(draw.randrange(0, 70)))
        b = altered(draw, a, draw.randrange(len(a) // share + 2))
        short, long = sorted((a, b), key=len)
        if share * distance(a, b) <= len(long):
            met += 1
            assert own_pieces(long, share) & sought_pieces(short, share), (a, b)
    assert met > 5000


def test_each_pair_comes_once(spark):
    rows = [(1, "x", "anna maria"), (2, "x", "ana maria"), (3, "x", "anna mario"), (4, "y", "anna maria"), (5, None, "anna maria"), (6, "x", None)]
    got = similar_pairs(spark.createDataFrame(rows, "k long, b string, t string"), "b", "k", "t").collect()
    assert sorted(map(tuple, got)) == [(1, 2), (1, 3), (2, 3)]
