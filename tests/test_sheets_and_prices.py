"""Sheets with display headers, and the retail price repeated for each month."""

import tempfile
from decimal import Decimal

from stockroom.operators.inventory import retail_price
from stockroom.sources.sheets import load_sheet, normalize_columns
from tests.helpers import frame


def test_headers_are_lower_cased_with_underscores(spark):
    df = spark.createDataFrame([(1, 2, 3)], "`Order ID` int, `RFM  Score` int, `Sub-Category` int")
    assert normalize_columns(df).columns == ["order_id", "rfm__score", "sub-category"]


def test_sheet_values_stay_as_written(spark):
    folder = tempfile.mkdtemp(prefix="sheet-", dir="/tmp")
    with open(f"{folder}/sheet.csv", "w", encoding="utf-8") as f:
        f.write('Segment,RFM Score\nChampions,"555, 554"\n"Say ""hi""",007\nEmpty,\n')
    rows = load_sheet(spark, f"{folder}/sheet.csv").collect()
    assert [(r.segment, r.rfm_score) for r in rows] == [("Champions", "555, 554"), ('Say "hi"', "007"), ("Empty", None)]


def test_retail_price_is_repeated_for_each_month(spark):
    items = frame(spark, "item_card", [{"item_no": "A", "unit_price": Decimal("7.50")}, {"item_no": "B"}, {"item_no": "C", "unit_price": Decimal(0)}])
    found = {tuple(r) for r in retail_price(items, [(2023, 12), (2024, 1)]).collect()}
    assert found == {(i, *m, p) for i, p in [("A", Decimal("7.50")), ("C", Decimal(0))] for m in [(2023, 12), (2024, 1)]}
