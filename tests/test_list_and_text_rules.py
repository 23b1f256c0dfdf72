"""List parameters, numeric text and keyed updates."""

import pytest
from pyspark.sql import functions as F

from stockroom.functions.lists import in_list, split_list
from stockroom.functions.text import is_numeric
from stockroom.operators.merge import update_from


def test_split_list_modes():
    assert split_list("A, B,,C ") == ("A", " B", "C ")
    assert split_list("A, B,,C ", "right") == ("A", " B", "C")
    assert split_list("A, B,,C ", "both") == ("A", "B", "C")
    assert split_list("S1,S1") == ("S1",)
    assert split_list(None) is None
    assert split_list("") == ()


def test_in_list_trailing_spaces_only(spark):
    df = spark.createDataFrame([("A",), ("B",), ("C",), ("B ",)], "v string")
    got = sorted(r.v for r in df.filter(in_list("v", "A, B,,C ", "right")).collect())
    assert got == ["A", "C"]
    assert df.filter(in_list("v", "")).count() == 0


def test_is_numeric(spark):
    yes = ["123", "1e5", "1,000", "+", "-", ".", " 42 ", "-1.5E-3", "100000042"]
    no = ["", "SO1", "NaN", None, "12d", "$", "   ", "EXT12", "e5"]
    df = spark.createDataFrame([(v,) for v in yes + no], "v string")
    got = [r.n for r in df.select(is_numeric("v").alias("n")).collect()]
    assert got == [True] * len(yes) + [False] * len(no)


def test_update_from_semantics(spark):
    target = spark.createDataFrame([(1, 7), (2, 7), (3, 7)], "k int, v int")
    source = spark.createDataFrame([(2, None), (9, 1)], "k int, v int")
    got = {r.k: r.v for r in update_from(target, source, ["k"], "v").collect()}
    assert got == {1: 7, 2: None, 3: 7}
    clash = spark.createDataFrame([(1, 1), (1, 2)], "k int, v int")
    with pytest.raises(ValueError):
        update_from(target, clash, ["k"], "v").collect()


def test_update_from_where(spark):
    target = spark.createDataFrame([(1, "a", 7), (1, "b", 7)], "k int, m string, v int")
    source = spark.createDataFrame([(1, 5)], "k int, v int")
    got = {r.m: r.v for r in update_from(target, source, ["k"], "v", where=F.col("m") == "a").collect()}
    assert got == {"a": 5, "b": 7}
