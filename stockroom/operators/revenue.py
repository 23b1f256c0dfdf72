"""Sales and return revenue: store periods, line matching, signed amounts, posted documents.

Joins are keyed so that header-level work happens once per header: the
posted-document lookups run against headers (fewer rows than lines) and the
result is joined to the lines on ``document_no``, the key the line–header
join already partitions by. Store periods are a small table; Spark
broadcasts them when their measured size is under the broadcast threshold
and falls back to a shuffle join otherwise.

Headers and cards are hashed and the lines stream past them, so that a task
holds its share of the former only and never sorts lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stockroom.functions.lists import ListParam, in_list
from stockroom.functions.text import is_numeric, starts_with_return

INVOICE_MODES = ("All", "Posted", "NonePosted")
REPORT_COLUMNS = (
    "posted_no",
    "store_no",
    "document_no",
    "category_code",
    "item_no",
    "variant_code",
    "variant_item_no",
    "variant",
    "color",
    "size",
    "quantity",
    "net_amount",
    "gross_amount",
    "discount_amount",
)
MONEY = "decimal(38,2)"
#: Tasks at least that the lines of one very frequent item are dealt to.
DEALT = 8


def store_periods(store: DataFrame, stores: ListParam, company: str) -> DataFrame:
    """Locations and validity periods of the listed stores of one company.

    Store tokens are compared exactly; blank and repeated tokens add nothing.
    """
    return store.filter((F.col("company") == company) & in_list("store_no", stores)).select(
        "location_code", "start_date", "end_date", "store_no"
    )


def signed(amount: str, document_no: str = "document_no") -> Column:
    """The amount, negated on return documents."""
    return F.when(starts_with_return(document_no), -F.col(amount)).otherwise(F.col(amount))


def signed_amounts(lines: DataFrame) -> DataFrame:
    """Order lines with net, gross and discount negated on returns; quantity unchanged."""
    return lines.select(
        "document_no",
        "line_no",
        "quantity",
        signed("amount").cast("decimal(18,2)").alias("net_amount"),
        signed("amount_including_vat").cast("decimal(18,2)").alias("gross_amount"),
        signed("line_discount_amount").cast("decimal(18,2)").alias("discount_amount"),
    )


def header_lines(header: DataFrame, line: DataFrame) -> DataFrame:
    """Order lines with their header's store, location and posting date; lines without a header drop."""
    h = header.select("document_no", "store_no", F.col("location_code").alias("header_location"), "posting_date")
    return line.join(h.hint("shuffle_hash"), "document_no", "inner")


def _dealt(line: DataFrame) -> DataFrame:
    """Lines with a number that spreads those of one item."""
    return line.withColumn("dealt", F.pmod(F.xxhash64("document_no", "line_no"), F.lit(DEALT)).cast("int"))


def _for_all_dealt(cards: DataFrame) -> DataFrame:
    """Each card once for every number that :func:`_dealt` gives."""
    return cards.withColumn("card_dealt", F.explode(F.sequence(F.lit(0), F.lit(DEALT - 1)))).hint("shuffle_hash")


def store_sales_lines(
    header: DataFrame,
    line: DataFrame,
    periods: DataFrame,
    item: DataFrame,
    sku: DataFrame,
) -> DataFrame:
    """Lines posted at a store location within a valid period, with SKU colour and size.

    A line repeats once per matching period (overlaps repeat it); a NULL end
    date matches nothing. Lines of unknown items or unregistered variants drop.
    """
    p = periods.select(
        F.col("location_code").alias("p_location"), F.col("start_date").alias("p_start"),
        F.col("end_date").alias("p_end"),
    )
    hl = header_lines(header, line)
    in_period = hl.join(
        p,
        (F.col("header_location") == F.col("p_location"))
        & (F.col("posting_date") >= F.col("p_start"))
        & (F.col("posting_date") <= F.col("p_end")),
        "inner",
    )
    # Unknown items leave through the SKU cards, so that lines are joined once, by item and variant.
    s = sku.join(item.select("item_no"), "item_no", "left_semi").select(
        F.col("item_no").alias("variant_item_no"), F.col("variant_code").alias("variant"), "color", "size"
    )
    same_variant = (F.col("item_no") == F.col("variant_item_no")) & (F.col("variant_code") == F.col("variant"))
    found = _dealt(in_period).join(_for_all_dealt(s), same_variant & (F.col("dealt") == F.col("card_dealt")), "inner")
    return found.drop("dealt", "card_dealt")


def _memo_lookups(memo: DataFrame, strict: bool):
    blank_order = F.col("return_order_no") == ""
    ext = F.col("external_document_no")
    numeric = is_numeric(ext)
    by_ext = memo.filter(blank_order & ~numeric)
    by_web = memo.filter(blank_order & numeric)
    if strict:
        by_ext = by_ext.filter(F.trim(ext) != "")
        by_web = by_web.filter(F.trim(ext) != "")
    return (
        by_ext.filter(ext.isNotNull()).select(F.col("posted_no").alias("b_no"), ext.alias("b_key")),
        by_web.select(F.col("posted_no").alias("c_no"), ext.alias("c_key")),
    )


def _header_key(value: Column, match_blank: bool = True) -> Column:
    """Key for a lookup by ``value``. Headers without one match nothing and are dealt over all tasks."""
    usable = value.isNotNull() if match_blank else F.trim(value) != ""
    return F.struct(F.when(usable, value).alias("value"), F.when(usable, None).otherwise(F.col("document_no")).alias("spread"))


def _memo_key(value: str) -> Column:
    return F.struct(F.col(value).alias("value"), F.lit(None).cast("string").alias("spread"))


def order_postings(invoice: DataFrame, memo: DataFrame) -> DataFrame:
    """Posted documents by order number: invoices by order, credit memos by return order."""
    return invoice.select("posted_no", F.col("order_no").alias("order_key"), "posting_date").unionByName(
        memo.select("posted_no", F.col("return_order_no").alias("order_key"), "posting_date")
    )


def posted_documents(
    header: DataFrame, invoice: DataFrame, memo: DataFrame, match_blank: bool = True
) -> DataFrame:
    """Posted invoice or credit memo number found for each order header.

    Three independent lookups, each a left join that multiplies rows when it
    matches several documents: (A) invoices and memos by order number,
    (B) memos with a blank return order and a non-numeric external number
    equal to the header's, (C) memos with a blank return order and a numeric
    external number equal to the header's web order id. ``posted_no`` is the
    first non-NULL of A, B, C. With ``match_blank=False`` lookups B and C never
    match on a NULL, empty or all-space value (blank references otherwise
    match every blank memo).
    """
    a = order_postings(invoice, memo).select(F.col("posted_no").alias("a_no"), F.col("order_key").alias("a_key"))
    b, c = _memo_lookups(memo, strict=not match_blank)
    h = header.select("document_no", "external_document_no", "web_order_id")
    b_cond = _header_key(F.col("external_document_no"), match_blank) == _memo_key("b_key")
    c_cond = _header_key(F.col("web_order_id"), match_blank) == _memo_key("c_key")
    joined = (
        h.join(a.hint("shuffle_hash"), F.col("document_no") == F.col("a_key"), "left")
        .join(b.hint("shuffle_hash"), b_cond, "left")
        .join(c.hint("shuffle_hash"), c_cond, "left")
    )
    return joined.select("document_no", F.coalesce("a_no", "b_no", "c_no").alias("posted_no"))


def posted_flags(header: DataFrame, invoice: DataFrame, memo: DataFrame) -> DataFrame:
    """One row per header with ``posted`` = some posted document matches it.

    Uses the distinct keys of each lookup, so no header is multiplied.
    """
    a_keys = order_postings(invoice, memo).select(F.col("order_key").alias("a_key")).distinct()
    b, c = _memo_lookups(memo, strict=False)
    b_keys = b.select("b_key").distinct()
    c_keys = c.select("c_key").distinct()
    flagged = (
        header.join(a_keys, F.col("document_no") == F.col("a_key"), "left")
        .join(b_keys, _header_key(F.col("external_document_no")) == _memo_key("b_key"), "left")
        .join(c_keys, _header_key(F.col("web_order_id")) == _memo_key("c_key"), "left")
    )
    posted = F.col("a_key").isNotNull() | F.col("b_key").isNotNull() | F.col("c_key").isNotNull()
    return flagged.select(*header.columns, posted.alias("posted"))


def revenue_report(
    store: DataFrame,
    header: DataFrame,
    line: DataFrame,
    item: DataFrame,
    sku: DataFrame,
    invoice: DataFrame,
    memo: DataFrame,
    stores: ListParam,
    company: str,
    invoice_mode: str = "All",
    match_blank: bool = True,
) -> DataFrame:
    """Line-level revenue of the listed stores with signed amounts and posted document number.

    ``invoice_mode`` is ``All``, ``Posted`` (a posted document was found) or
    ``NonePosted``; anything else raises ``ValueError``.
    """
    if invoice_mode not in INVOICE_MODES:
        raise ValueError(f"unknown invoice mode {invoice_mode!r}; expected one of {INVOICE_MODES}")
    periods = store_periods(store, stores, company)
    headers = header.filter(in_list("store_no", stores))
    lines = store_sales_lines(headers, line, periods, item, sku)
    posted = posted_documents(headers, invoice, memo, match_blank)
    report = lines.join(posted.hint("shuffle_hash"), "document_no", "left").select(
        "posted_no",
        "store_no",
        "document_no",
        "category_code",
        "item_no",
        "variant_code",
        "variant_item_no",
        "variant",
        "color",
        "size",
        "quantity",
        signed("amount").cast("decimal(18,2)").alias("net_amount"),
        signed("amount_including_vat").cast("decimal(18,2)").alias("gross_amount"),
        signed("line_discount_amount").cast("decimal(18,2)").alias("discount_amount"),
    )
    if invoice_mode == "Posted":
        return report.filter(F.col("posted_no").isNotNull())
    if invoice_mode == "NonePosted":
        return report.filter(F.col("posted_no").isNull())
    return report


def store_monthly_revenue(header: DataFrame, line: DataFrame) -> DataFrame:
    """Net, gross and discount revenue per store and posting month, returns subtracted."""
    hl = header_lines(header, line)
    return hl.groupBy(
        "store_no", F.year("posting_date").alias("year"), F.month("posting_date").alias("month")
    ).agg(
        F.sum(signed("amount")).cast(MONEY).alias("net_amount"),
        F.sum(signed("amount_including_vat")).cast(MONEY).alias("gross_amount"),
        F.sum(signed("line_discount_amount")).cast(MONEY).alias("discount_amount"),
        F.count(F.lit(1)).alias("lines"),
        F.countDistinct("document_no").alias("documents"),
    )


def category_revenue_share(header: DataFrame, line: DataFrame) -> DataFrame:
    """Each category's share of the month's net revenue (NULL category is its own group)."""
    hl = header_lines(header, line)
    per_cat = hl.groupBy(
        F.year("posting_date").alias("year"), F.month("posting_date").alias("month"), "category_code"
    ).agg(F.sum(signed("amount")).cast(MONEY).alias("net_amount"))
    total = F.sum("net_amount").over(Window.partitionBy("year", "month"))
    return per_cat.withColumn(
        "share", F.when(total != 0, F.col("net_amount").cast("double") / total.cast("double"))
    )


def return_share_by_store(header: DataFrame, line: DataFrame) -> DataFrame:
    """Returned net amount as a share of sold net amount, per store."""
    hl = header_lines(header, line)
    ret = starts_with_return("document_no")
    g = hl.groupBy("store_no").agg(
        F.coalesce(F.sum(F.when(~ret, F.col("amount"))), F.lit(0)).cast(MONEY).alias("sold"),
        F.coalesce(F.sum(F.when(ret, F.col("amount"))), F.lit(0)).cast(MONEY).alias("returned"),
    )
    return g.withColumn(
        "return_share",
        F.when(F.col("sold") != 0, F.col("returned").cast("double") / F.col("sold").cast("double")),
    )


def unposted_by_store(header: DataFrame, invoice: DataFrame, memo: DataFrame) -> DataFrame:
    """Documents and documents still without a posted invoice or memo, per store and month."""
    flagged = posted_flags(header, invoice, memo)
    return flagged.groupBy(
        "store_no", F.year("posting_date").alias("year"), F.month("posting_date").alias("month")
    ).agg(
        F.count(F.lit(1)).alias("documents"),
        F.count(F.when(~F.col("posted"), 1)).alias("unposted"),
    )


def multi_posted_orders(header: DataFrame, invoice: DataFrame, memo: DataFrame) -> DataFrame:
    """Orders with two or more distinct posted documents by order number."""
    postings = order_postings(invoice, memo).filter(F.col("order_key").isNotNull())
    docs = header.select(F.col("document_no").alias("order_key"))
    return (
        postings.join(docs, "order_key", "left_semi")
        .groupBy(F.col("order_key").alias("document_no"))
        .agg(
            F.countDistinct("posted_no").alias("postings"),
            F.min("posting_date").alias("first_posted"),
            F.max("posting_date").alias("last_posted"),
        )
        .filter(F.col("postings") >= 2)
    )


def orphan_sales_lines(header: DataFrame, line: DataFrame, item: DataFrame, sku: DataFrame) -> DataFrame:
    """Order lines that cannot be reported, with the first problem found."""
    h = header.select(F.col("document_no").alias("h_doc")).distinct()
    # Each item with its variants, so that lines meet both in a single join.
    variants = sku.groupBy("item_no").agg(F.collect_set("variant_code").alias("variants"))
    known = item.select("item_no").distinct().join(variants, "item_no", "left")
    known = _for_all_dealt(known.withColumnRenamed("item_no", "i_item"))
    j = (
        _dealt(line.join(h.hint("shuffle_hash"), F.col("document_no") == F.col("h_doc"), "left"))
        .join(known, (F.col("item_no") == F.col("i_item")) & (F.col("dealt") == F.col("card_dealt")), "left")
        .withColumn("s_item", F.when(F.array_contains("variants", F.col("variant_code")), F.col("i_item")))
    )
    reason = (
        F.when(F.col("h_doc").isNull(), "no_header")
        .when(F.col("i_item").isNull(), "unknown_item")
        .when(F.col("s_item").isNull(), "unknown_variant")
    )
    return j.select("document_no", "line_no", "item_no", "variant_code", reason.alias("reason")).filter(
        F.col("reason").isNotNull()
    )


def headers_outside_store_period(header: DataFrame, store: DataFrame, company: str) -> DataFrame:
    """Headers whose location and date fit no period of their own store (open end allowed)."""
    periods = store.filter(F.col("company") == company).select(
        F.col("store_no").alias("p_store"), F.col("location_code").alias("p_location"), "start_date", "end_date"
    )
    at_place = (F.col("store_no") == F.col("p_store")) & (F.col("location_code") == F.col("p_location"))
    in_time = (F.col("start_date") <= F.col("posting_date")) & (
        F.col("end_date").isNull() | (F.col("posting_date") <= F.col("end_date"))
    )
    stores = periods.select(F.col("p_store").alias("s_store")).distinct()
    reason = (
        F.when(F.col("s_store").isNull(), "unknown_store")
        .when(F.col("p_store").isNull(), "wrong_location")
        .otherwise("outside_period")
    )
    return (
        header.join(periods, at_place & in_time, "left_anti")
        .join(stores, F.col("store_no") == F.col("s_store"), "left")
        .join(periods.select("p_store", "p_location").distinct(), at_place, "left")
        .select("document_no", "store_no", "location_code", "posting_date", reason.alias("reason"))
    )


def top_items_by_store(header: DataFrame, line: DataFrame, top: int = 5) -> DataFrame:
    """The ``top`` items by net revenue in each store (ties by item number)."""
    per_item = header_lines(header, line).groupBy("store_no", "item_no").agg(
        F.sum(signed("amount")).cast(MONEY).alias("net_amount")
    )
    w = Window.partitionBy("store_no").orderBy(F.col("net_amount").desc(), F.col("item_no").asc())
    return (
        per_item.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= top)
        .select("store_no", F.col("rank").cast("int").alias("rank"), "item_no", "net_amount")
    )


def distinct_items_by_store(header: DataFrame, line: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Approximate distinct items sold per store and month (HyperLogLog++)."""
    return header_lines(header, line).groupBy(
        "store_no", F.year("posting_date").alias("year"), F.month("posting_date").alias("month")
    ).agg(F.approx_count_distinct("item_no", relative_error).alias("items"))


def size_mix_by_group(header: DataFrame, line: DataFrame, sku: DataFrame) -> DataFrame:
    """Each size's share of signed units sold within its product group."""
    with_header = line.join(header.select("document_no"), "document_no", "left_semi")
    sold = with_header.groupBy("item_no", "variant_code").agg(F.sum(signed("quantity")).alias("units"))
    s = sku.select("item_no", "variant_code", "product_group_code", "size")
    units = sold.join(s, ["item_no", "variant_code"], "inner").groupBy("product_group_code", "size").agg(
        F.sum("units").cast(MONEY).alias("units")
    )
    total = F.sum("units").over(Window.partitionBy("product_group_code"))
    return units.withColumn("share", F.when(total != 0, F.col("units").cast("double") / total.cast("double")))


def numeric_external_numbers(memo: DataFrame) -> DataFrame:
    """Whether each credit memo's external document number reads as a number."""
    return memo.select("posted_no", is_numeric("external_document_no").alias("is_numeric"))


# Width of the value buckets that split each store's item ranking: 20 per power of ten.
BUCKETS_PER_DECADE = 20


def _rank_bucket(net: Column) -> Column:
    """A coarse bucket that never decreases along the ranking order (net descending, NULL last).

    Positive amounts are bucketed by the logarithm of their size, larger
    amounts first; zero, then losses (smaller first), then NULL follow. Equal
    amounts always share a bucket, and monotone rounding of the logarithm can
    only merge neighbouring buckets, never reorder them.
    """
    size = F.floor(F.log10(F.abs(net).cast("double")) * BUCKETS_PER_DECADE)
    return (
        F.when(net > 0, -size)
        .when(net == 0, F.lit(10_000))
        .when(net < 0, F.lit(20_000) + size)
        .otherwise(F.lit(40_000))
        .cast("int")
    )


def abc_item_classes(
    header: DataFrame, line: DataFrame, a_share: float = 0.80, b_share: float = 0.95
) -> DataFrame:
    """Pareto classes of each store's items by signed net revenue.

    Items with positive net revenue are ranked from the largest down (ties by
    item number); an item is class ``A`` while the revenue of the items ranked
    before it is below ``a_share`` of the store's positive total, ``B`` below
    ``b_share``, ``C`` otherwise. Items whose returns cancel or exceed their
    sales are ``C`` with NULL shares. The comparison is done in decimals, so
    the class never depends on rounding.

    The running totals are a two-level prefix sum, so no task holds a whole
    store: items are grouped into value buckets that follow the ranking
    order, the per-store offsets of each bucket come from a window over the
    bucket totals (at most a few thousand rows per store), and only the items
    inside one bucket are ranked together.
    """
    per_item = header_lines(header, line).groupBy("store_no", "item_no").agg(
        F.sum(signed("amount")).cast(MONEY).alias("net_amount")
    ).withColumn("_bucket", _rank_bucket(F.col("net_amount")))
    zero = F.lit(0).cast(MONEY)
    positive = F.when(F.col("net_amount") > 0, F.col("net_amount"))

    buckets = per_item.groupBy(F.col("store_no").alias("_store"), "_bucket").agg(
        F.count(F.lit(1)).alias("_n"), F.coalesce(F.sum(positive), zero).alias("_pos")
    )
    along = Window.partitionBy("_store").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    offsets = buckets.select(
        "_store",
        "_bucket",
        (F.sum("_n").over(along) - F.col("_n")).alias("_rank_before"),
        (F.sum("_pos").over(along) - F.col("_pos")).cast(MONEY).alias("_sum_before"),
        F.sum("_pos").over(Window.partitionBy("_store")).cast(MONEY).alias("_total"),
    )
    same_bucket = F.col("store_no").eqNullSafe(F.col("_store")) & (per_item["_bucket"] == offsets["_bucket"])
    placed = per_item.join(offsets, same_bucket, "inner").drop(offsets["_bucket"])

    order = [F.col("net_amount").desc_nulls_last(), F.col("item_no").asc_nulls_first()]
    inside = Window.partitionBy("store_no", "_bucket").orderBy(*order)
    running = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    with_totals = (
        placed.withColumn("rank", (F.col("_rank_before") + F.row_number().over(inside)).cast("int"))
        .withColumn("_through", (F.col("_sum_before") + F.sum(positive).over(running)).cast(MONEY))
        .withColumn("_total", F.when(F.col("_total") > 0, F.col("_total")))
    )
    before = F.col("_through") - F.col("net_amount")
    is_pos = F.col("net_amount") > 0
    cls = (
        F.when(is_pos & (before < F.col("_total") * F.lit(str(a_share)).cast("decimal(9,6)")), "A")
        .when(is_pos & (before < F.col("_total") * F.lit(str(b_share)).cast("decimal(9,6)")), "B")
        .otherwise("C")
    )
    return with_totals.select(
        "store_no",
        "item_no",
        "net_amount",
        "rank",
        F.when(is_pos, F.col("net_amount").cast("double") / F.col("_total").cast("double")).alias("revenue_share"),
        F.when(is_pos, F.col("_through").cast("double") / F.col("_total").cast("double")).alias("cumulative_share"),
        cls.alias("abc_class"),
    )
