"""Folder tables as streams, orders that move between months, late headers, text rules."""

import datetime as dt
from decimal import Decimal

import pytest
from tests.helpers import d, frame

from stockroom.functions.text import contains_folded, is_numeric
from stockroom.plans import ingest
from stockroom.streaming.ledger import live_stock
from stockroom.streaming.sales import live_revenue


def _header(no, store, day):
    return {"document_no": no, "store_no": store, "location_code": "R001", "posting_date": d(day)}


def _line(no, amount):
    money = Decimal(amount)
    return {"document_no": no, "line_no": 10000, "item_no": "10A", "quantity": Decimal(1), "amount": money, "amount_including_vat": money}


def _write(spark, folder, table, rows, name=None):
    frame(spark, table, rows).write.parquet(f"{folder}/{name or table}.parquet")


def test_stream_reads_folder_of_part_files_like_one_file(spark, sf001, tmp_path):
    spark.read.parquet(f"{sf001}/item_ledger.parquet").repartition(3).write.parquet(f"{tmp_path}/item_ledger.parquet")
    key = lambda df: sorted(map(str, df.collect()))
    assert key(live_stock(spark, str(tmp_path))) == key(live_stock(spark, sf001)) != []


def test_stream_without_input_fails(spark, tmp_path):
    with pytest.raises(Exception, match="(?i)no input file|PATH_NOT_FOUND"):
        live_stock(spark, str(tmp_path))


def test_line_before_its_header_counts_later(spark, tmp_path):
    _write(spark, tmp_path, "order_line", [_line("SO1", 5), _line("SO2", 7)])
    _write(spark, f"{tmp_path}/early", "order_header", [_header("SO1", "S1", "2024-01-05")])
    _write(spark, f"{tmp_path}/late", "order_header", [_header("SO1", "S1", "2024-01-05"), _header("SO2", "S1", "2024-01-05")])
    total = lambda headers: [float(r.net_amount) for r in live_revenue(spark, str(tmp_path), f"{tmp_path}/{headers}").collect()]
    assert total("early") == [5.0]
    assert total("late") == [12.0]


def test_only_order_of_a_month_moves_away(spark, tmp_path):
    target = f"{tmp_path}/stored"
    for name, day, store in (("a", "2024-01-05", "S1"), ("b", "2024-02-05", "S2"), ("b2", "2024-02-05", "S2")):
        _write(spark, f"{tmp_path}/{name}", "order_header", [_header("SO1", store, day)])
        _write(spark, f"{tmp_path}/{name}", "order_line", [_line("SO1", 5), _line(f"SO-{name}", 1)])
        rows = ingest.ingest_sales_documents(spark, f"{tmp_path}/{name}", target).collect()
        assert [(r.store_no, r.posting_date) for r in rows] == [(store, dt.date.fromisoformat(day))]
    rejected = spark.read.parquet(f"{target}/quarantine_lines").collect()
    assert {r.document_no for r in rejected} == {"SO-a", "SO-b", "SO-b2"}


def test_keyword_spellings_and_numbers(spark):
    spelled = ["Áo N\u1eee", "n\u1eef", "nu\u031b\u0303", "nu\u0303\u031b", "n\u01b0\u0303", "n\u0169\u031b"]
    other = ["n\u00ad\u1eef", "n\u200b\u1eef", "\uff4e\u1eef", "nu", "n\u01b0"]
    words = {w: True for w in spelled} | {w: False for w in other}
    df = spark.createDataFrame([(w,) for w in words], "w string")
    assert {r.w: r.x for r in df.select("w", contains_folded("w", "n\u1eef").alias("x")).collect()} == words
    numbers = {"12": True, " 1,200.5 ": True, "12\n": False, "x": False}
    df = spark.createDataFrame([(w,) for w in numbers], "w string")
    assert {r.w: r.x for r in df.select("w", is_numeric("w").alias("x")).collect()} == numbers
