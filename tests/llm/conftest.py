"""Small documents that the operators' tests share."""

from __future__ import annotations

import random

import pytest

from tests.conftest import data_dir, spark

__all__ = ["data_dir", "spark"]

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
#: Columns named like the operators' own ones.
EXTRA = ("key", "fp", "score", "_text", "_source", "size", "_rest", "a.b")


def words(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=draw.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="session")
def make(spark):
    """Documents from (doc_id, text, source) rows, with columns whose names could clash."""
    def documents(*rows):
        df = spark.createDataFrame([(i, t, "en", s, None if t is None else len(t)) for i, t, s in rows], SCHEMA)
        for name in EXTRA:
            df = df.selectExpr("*", f"'{name}' as `{name}`")
        return df
    return documents


#: Null, empty, blank, tiny, repeated and very long texts, and rows without id or source.
ODD = [(1, None, None), (2, "", "a"), (3, " \n\t ", "a"), (4, "é", "b"), (5, words(5, 60), "a"), (5, words(5, 60), "a"),
       (6, words(5, 60), None), (None, None, "a"), (None, words(7, 30), None), (8, "x" * 300_000, "b"), (9, words(9, 30_000), "a"),
       (None, words(5, 60), "b")]
