"""Partition rewrites, ingest reloads and stream restarts."""

import glob
import os
import tempfile

from pyspark.sql import functions as F

from stockroom.plans import customers, ingest, inventory
from stockroom.plans.common import tables
from stockroom.storage import job_path
from stockroom.streaming import ledger as ledger_streams
from stockroom.streaming import sales as sales_streams
from stockroom.streaming.common import keyed_upsert, read_keyed


def _files(path):
    return {p: os.path.getmtime(p) for p in glob.glob(f"{path}/**/*.parquet", recursive=True)}


def test_rerunning_a_month_replaces_only_that_month(spark, sf001):
    first = sorted(inventory.build_monthly_inventory(spark, sf001).collect())
    path = job_path(spark, "monthly_inventory", sf001)
    before = _files(path)
    inventory.build_monthly_inventory(spark, sf001, months=[(2024, 3)])
    after = _files(path)
    others = {p: t for p, t in before.items() if "month=3" not in p}
    assert all(after.get(p) == t for p, t in others.items())
    again = sorted(inventory.build_monthly_inventory(spark, sf001).collect())
    assert again == first


def test_refresh_rejects_nothing_and_is_idempotent(spark, sf001):
    once = sorted(inventory.refresh_inventory_month(spark, sf001).collect())
    twice = sorted(inventory.refresh_inventory_month(spark, sf001).collect())
    assert once == twice


def test_ledger_ingest_reload_is_idempotent(spark, data_root):
    src = os.path.join(data_root, "sf0.001")
    target = tempfile.mkdtemp(prefix="ingest-", dir="/tmp")
    first = ingest.ingest_ledger(spark, src, target).collect()
    second = ingest.ingest_ledger(spark, src, target).collect()
    assert sorted(first) == sorted(second)
    assert len({r.entry_no for r in second}) == len(second)
    assert spark.read.parquet(f"{target}/quarantine").filter(F.col("reason") == "").count() == 0


def test_live_stock_survives_a_restart(spark, data_root):
    src = os.path.join(data_root, "sf0.001")
    (ledger,) = tables(spark, src, "item_ledger")
    landing = tempfile.mkdtemp(prefix="landing-", dir="/tmp")
    rows = ledger.orderBy(F.desc("entry_timestamp"))
    first, rest = rows.randomSplit([0.5, 0.5], seed=7)
    first.coalesce(1).write.parquet(f"{landing}/part1")
    for f in glob.glob(f"{landing}/part1/*.parquet"):
        os.link(f, f"{landing}/item_ledger-1.parquet")
    partial = ledger_streams.live_stock(spark, landing).count()
    rest.unionByName(first.limit(50)).coalesce(1).write.parquet(f"{landing}/part2")
    for f in glob.glob(f"{landing}/part2/*.parquet"):
        os.link(f, f"{landing}/item_ledger-2.parquet")
    streamed = ledger_streams.live_stock(spark, landing)
    batch = (
        ledger.dropDuplicates(["entry_no"])
        .groupBy("item_no", "variant_code", "location_code")
        .agg(F.sum("quantity").cast("decimal(38,2)").alias("quantity"))
        .filter(F.col("quantity") != 0)
    )
    assert partial > 0
    assert sorted(map(tuple, streamed.collect()), key=str) == sorted(map(tuple, batch.collect()), key=str)


def _land(df, landing, name, part):
    df.coalesce(1).write.parquet(f"{landing}/{part}")
    for i, f in enumerate(sorted(glob.glob(f"{landing}/{part}/*.parquet"))):
        os.link(f, f"{landing}/{name}-{part}-{i}.parquet")


def test_deduplicated_ledger_restart_appends_each_entry_once(spark, data_root):
    src = os.path.join(data_root, "sf0.001")
    (ledger,) = tables(spark, src, "item_ledger")
    landing = tempfile.mkdtemp(prefix="landing-", dir="/tmp")
    first, rest = ledger.randomSplit([0.6, 0.4], seed=3)
    _land(first, landing, "item_ledger", "a")
    ledger_streams.deduplicated_ledger(spark, landing).count()
    _land(rest.unionByName(first.limit(100)), landing, "item_ledger", "b")
    out = ledger_streams.deduplicated_ledger(spark, landing)
    nos = [r.entry_no for r in out.select("entry_no").collect()]
    assert len(nos) == len(set(nos)) == ledger.select("entry_no").distinct().count()


def test_live_revenue_restart_counts_repeated_lines_once(spark, data_root):
    src = os.path.join(data_root, "sf0.001")
    header, line = tables(spark, src, "order_header", "order_line")
    landing = tempfile.mkdtemp(prefix="landing-", dir="/tmp")
    first, rest = line.randomSplit([0.5, 0.5], seed=11)
    _land(first, landing, "order_line", "a")
    sales_streams.live_revenue(spark, landing, header_dir=src).count()
    _land(rest.unionByName(first.limit(40)), landing, "order_line", "b")
    streamed = sorted(tuple(r) for r in sales_streams.live_revenue(spark, landing, header_dir=src).collect())
    sign = F.when(F.upper("document_no").startswith("SR"), -1).otherwise(1)
    batch = (
        line.dropDuplicates(["document_no", "line_no"])
        .join(header.select("document_no", "store_no", "posting_date"), "document_no")
        .groupBy("store_no", "posting_date")
        .agg(
            F.sum(F.col("amount") * sign).cast("decimal(38,2)").alias("net_amount"),
            F.sum(F.col("amount_including_vat") * sign).cast("decimal(38,2)").alias("gross_amount"),
            F.count(F.lit(1)).alias("line_count"),
        )
    )
    assert streamed == sorted(tuple(r) for r in batch.collect())


def test_keyed_table_has_the_latest_value_of_every_key(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="keyed-", dir="/tmp"), "table")
    ddl = "k string, v int"
    write = keyed_upsert(path)
    for batch_id, rows in [(0, [("a", 1), (None, 2)]), (1, [("a", 3)]), (2, [(None, 5), ("b", 7)]), (1, [("a", 3)])]:  # batch 1 is replayed
        write(spark.createDataFrame(rows, ddl), batch_id)
    found = {tuple(r) for r in read_keyed(spark, path, ["k"], ["k", "v"], ddl).collect()}
    assert found == {("a", 3), (None, 5), ("b", 7)}


def test_daily_movements_survive_a_restart(spark, data_root):
    src = os.path.join(data_root, "sf0.001")
    (ledger,) = tables(spark, src, "item_ledger")
    landing = tempfile.mkdtemp(prefix="landing-", dir="/tmp")
    first, rest = ledger.randomSplit([0.5, 0.5], seed=5)
    _land(first, landing, "item_ledger", "a")
    assert ledger_streams.daily_movements(spark, landing).count() > 0
    _land(rest.unionByName(first.limit(30)), landing, "item_ledger", "b")
    batch = ledger.dropDuplicates(["entry_no"]).groupBy("posting_date", "location_code", "entry_type")
    batch = batch.agg(F.sum("quantity").cast("decimal(38,2)").alias("quantity"), F.count("*").alias("entries"))
    for _ in range(2):
        assert sorted(map(tuple, ledger_streams.daily_movements(spark, landing).collect()), key=str) == sorted(map(tuple, batch.collect()), key=str)


def test_live_rfm_values_survive_a_restart(spark, data_root):
    src = os.path.join(data_root, "sf0.001")
    (lines,) = tables(spark, src, "web_order_line")
    landing = tempfile.mkdtemp(prefix="landing-", dir="/tmp")
    first, rest = lines.randomSplit([0.5, 0.5], seed=6)
    _land(first, landing, "web_order_line", "a")
    assert sales_streams.live_rfm_values(spark, landing, returns_dir=src).count() > 0
    _land(rest.unionByName(first.limit(30)), landing, "web_order_line", "b")
    streamed = {r.customer_id: (r.recency, r.frequency, round(r.monetary, 6)) for r in sales_streams.live_rfm_values(spark, landing, returns_dir=src).collect()}
    assert streamed == {r.customer_id: (r.recency, r.frequency, round(r.monetary, 6)) for r in customers.rfm_values(spark, src).collect()}
