"""Exact copies on small made-up rows, against grouping the normalised texts in Python."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from primeledger.llm import copies


def plain(rows):
    """(doc_id, keep_id, group_size, kept) of every row."""
    groups = {}
    for doc_id, text in rows:
        groups.setdefault(re.sub("[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), doc_id))
    out = []
    for doc_id, text in rows:
        own = groups[re.sub("[\x20\x09-\x0D]", "", text or "")]
        out.append((doc_id, min(own)[1], len(own), min(own)[1] == doc_id))
    return sorted(out)


def documents(spark, rows):
    """Rows with extra columns that bear names that the operator uses itself."""
    return spark.createDataFrame([(i, t, 1, "x") for i, t in rows],
                                 "doc_id long, text string, _length int, keep_id string")


def answer(df):
    return sorted(map(tuple, df.select("doc_id", "keep_id", "group_size", "kept").collect()))


def test_copies_equal_plain_grouping(spark):
    rng = random.Random(3)
    rows = [(i, "".join(rng.choice("ab \n\t") for _ in range(rng.randrange(7)))) for i in range(400)]
    beginning = "same start " * 10  # longer than what is hashed first
    rows += [(1000, None), (1001, beginning + "x"), (1002, beginning + "y"), (1003, beginning + " x"),
             (1004, "é" * 100_000), (1005, "é" * 100_000 + "\v\f\r"), (1006, " "), (1007, "alone")]
    assert answer(copies.exact_copies(documents(spark, rows))) == plain(rows)


def test_a_group_that_holds_most_rows(spark):
    rows = [(i, "the same text") for i in range(3000)] + [(i, f"text {i // 2}") for i in range(3000, 3400)]
    assert answer(copies.exact_copies(documents(spark, rows))) == plain(rows)


def test_repeated_and_missing_ids(spark):
    got = answer(copies.exact_copies(documents(spark, [(1, "a"), (1, "a"), (2, "a "), (3, "b"), (3, "b")])))
    assert got == [(1, 2, 3, False), (1, 2, 3, False), (2, 2, 3, True), (3, 3, 2, True), (3, 3, 2, True)]
    rows = documents(spark, [(None, "a"), (5, "a")])
    assert {(r["doc_id"], r["keep_id"], r["kept"]) for r in copies.exact_copies(rows).collect()} == {
        (None, 5, False), (5, 5, True)}


def test_carried_columns_and_what_stays(spark):
    docs = documents(spark, [(1, "a b"), (2, "ab"), (3, "c"), (None, "ab")])
    carried = copies.exact_copies(docs, {"size": F.length("text")})
    assert {(r["doc_id"], r["size"]) for r in carried.collect()} == {(1, 3), (2, 2), (3, 1), (None, 2)}
    left = copies.drop_copies(docs)
    assert left.columns == docs.columns
    assert {r["doc_id"] for r in left.collect()} == {1, 3, None}


def test_no_rows(spark):
    assert copies.exact_copies(documents(spark, [])).collect() == []


@pytest.mark.parametrize("word", ["Python", "Pandas", "Arrow"])
def test_only_built_in_expressions(spark, word):
    plan = copies.exact_copies(documents(spark, [(1, "a"), (2, "a")]))._jdf.queryExecution().executedPlan().toString()
    assert word not in plan
