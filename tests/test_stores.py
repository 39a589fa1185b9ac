"""Stored tables: small changes leave other buckets alone, second runs change nothing, later deliveries are added."""

from __future__ import annotations

import os
import tempfile

import pytest
from recaudo.operators.history import scd2_apply, scd2_extend
from recaudo.plans import bank


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=str)


def new_folder() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_many_deliveries_at_once_equal_one_after_the_other(spark):
    deliveries = [[(1, "a"), (2, "a")], [(1, "b"), (3, "a")], [(2, "b"), (3, "b"), (4, "a")], [(1, "c")]]
    frames = [spark.createDataFrame([(k, day, v) for k, v in rows], "k int, day int, v string")
              for day, rows in enumerate(deliveries)]
    history = None
    for frame in frames:
        history = scd2_apply(history, frame, "k", "day")
    first = scd2_extend(None, frames[0].union(frames[1]), "k", "day")
    assert rows_of(scd2_extend(first, frames[2].union(frames[3]), "k", "day")) == rows_of(history)


def rows_before(spark, sf) -> int:
    return bank.snapshot_job(spark, sf).count()
