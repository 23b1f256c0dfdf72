"""Physical plans: built-in expressions only, filters reaching the scan."""

from stockroom.plans import customers, inventory, revenue, stock


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_evaluation_in_headline_jobs(spark, sf001):
    for df in (
        inventory.monthly_inventory(spark, sf001),
        stock.stock_on_hand_report(spark, sf001),
        revenue.revenue_report(spark, sf001),
        customers.order_totals(spark, sf001),
    ):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_list_filters_reach_the_parquet_scan(spark, sf001):
    plan = _plan(stock.stock_on_hand_report(spark, sf001))
    assert "PushedFilters" in plan and "In(location_code" in plan


def test_monthly_build_scans_the_ledger_once(spark, sf001):
    plan = _plan(inventory.monthly_inventory(spark, sf001))
    assert plan.count("item_ledger.parquet") == 1


def test_frequent_items_and_blank_keys_do_not_meet_in_one_task(spark, sf001):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        stock_plan, age_plan = _plan(stock.stock_on_hand_report(spark, sf001)), _plan(inventory.age_report(spark, sf001))
        posted = _plan(revenue.posted_documents(spark, sf001))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    for plan in (stock_plan, age_plan):  # ledger rows are first dealt by their entry number, not by item
        above = plan[: plan.index("item_ledger.parquet")].splitlines()
        dealt = [x for x in above if "Exchange hashpartitioning" in x][-1]
        assert "entry_no" in dealt
    assert "hashpartitioning(external_document_no" not in posted and "hashpartitioning(web_order_id" not in posted


def test_reports_over_the_stored_table_skip_the_ledger(spark, sf001):
    stored = inventory.build_monthly_inventory(spark, sf001)
    for job in (inventory.age_report, inventory.history_of_item):
        report = job(spark, sf001, monthly=stored)
        assert "item_ledger" not in _plan(report)
        assert report.exceptAll(job(spark, sf001)).count() == 0 < report.count()
