"""Items bought together, and what to recommend because of them.

An item found in fewer baskets than a pair must share can't be in such a pair,
so it leaves before pairs are formed. The items of a very large basket are dealt
into blocks, and each pair of blocks is a group of its own: no task forms all
pairs of a large basket, and no pair is lost. Customers buy far more products than a
sales document has items, so recommendations count pairs in arrays instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stockroom.functions.text import starts_with_return
from stockroom.operators.related import LINKS, SCORES, best_scores, close_products

#: Parts of a group whose customers are numbered apart.
DEALT = 8


def shared_baskets(entries: DataFrame, least_baskets: int, block_items: int = 200) -> DataFrame:
    """Pairs of items (``item_a`` < ``item_b``) in at least ``least_baskets`` common baskets.

    ``entries`` has the different pairs of ``basket`` and ``item``. Returns how many
    ``baskets`` hold both items, and how many hold each (``baskets_a``, ``baskets_b``).
    """
    items = entries.groupBy("item").agg(F.count("*").alias("n"))
    frequent = entries.join(items.where(F.col("n") >= least_baskets), "item", "left_semi")
    sizes = frequent.groupBy("basket").agg(F.ceil(F.count("*") / block_items).cast("int").alias("blocks"))
    dealt = frequent.join(sizes.where("blocks > 1"), "basket", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    own = F.pmod(F.xxhash64("item"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    met = dealt.select("basket", F.struct("item", own.alias("block")).alias("item"), other)
    low, high = F.least("item.block", "other"), F.greatest("item.block", "other")
    groups = met.groupBy("basket", low.alias("low"), high.alias("high")).agg(F.array_sort(F.collect_list("item")).alias("items"))

    def partners(a, i):
        rest = F.slice("items", i + 2, F.size("items"))
        # Two blocks form the pairs between them, one block those inside it.
        fitting = F.filter(rest, lambda b: (F.col("low") == F.col("high")) | (a["block"] != b["block"]))
        return F.transform(fitting, lambda b: F.struct(a["item"].alias("item_a"), b["item"].alias("item_b")))

    pairs = groups.select(F.explode(F.flatten(F.transform("items", partners))).alias("pair"))
    shared = pairs.groupBy("pair.item_a", "pair.item_b").agg(F.count("*").alias("baskets")).where(F.col("baskets") >= least_baskets)
    with_a = shared.join(items.select(F.col("item").alias("item_a"), F.col("n").alias("baskets_a")), "item_a")
    return with_a.join(items.select(F.col("item").alias("item_b"), F.col("n").alias("baskets_b")), "item_b")


def bought_together(lines: DataFrame, least_baskets: int = 3, block_items: int = 200) -> DataFrame:
    """Pairs of items that share at least ``least_baskets`` sales documents.

    A basket holds the different items of one document; returns are none.
    ``lift`` is how many times more often the pair occurs than it would if its
    items were bought independently of each other.
    """
    sales = lines.where(~starts_with_return("document_no"))
    entries = sales.select(F.col("document_no").alias("basket"), F.col("item_no").alias("item")).distinct()
    baskets = entries.select("basket").distinct().agg(F.count("*").alias("all_baskets"))  # one row
    expected = F.col("baskets_a").cast("double") * F.col("baskets_b")
    lift = F.col("baskets") * F.col("all_baskets") / expected
    pairs = shared_baskets(entries, least_baskets, block_items).join(F.broadcast(baskets))
    return pairs.select("item_a", "item_b", "baskets", "baskets_a", "baskets_b", lift.alias("lift"))


def recommend_products(
    lines: DataFrame, returns: DataFrame, top: int = 10, least_customers: int = 3, block_items: int = 5000, group_entries: int = 4_000_000
) -> DataFrame:
    """The ``top`` products each customer hasn't bought that go best with what they did buy.

    Two products are related if at least ``least_customers`` customers bought both.
    Their closeness is the squared number of those customers over the product of both
    products' customers, in millionths rounded down. A product's score is the sum of
    its closeness to all the customer bought; equal scores go by product id. Returned
    orders and lines without a customer or product count for nothing.

    Products are dealt into blocks of about ``block_items``, and customers into groups
    with about ``group_entries`` purchases. Links are counted for each two blocks, scores
    for each group and block, so that neither pairs of products nor all scores are rows.
    """
    listed = returns.select("order_id").where(F.col("order_id").isNotNull())
    known = lines.where(F.col("customer_id").isNotNull() & F.col("product_id").isNotNull())
    bought = known.join(listed, "order_id", "left_anti").select("customer_id", "product_id").distinct()

    # A product with fewer customers than a link needs has no links.
    frequent = bought.groupBy("product_id").agg(F.count("*").alias("n")).where(F.col("n") >= least_customers)
    sizes = frequent.agg(F.ceil(F.count("*") / block_items).cast("int").alias("blocks"), F.ceil(F.sum("n") / group_entries).cast("int").alias("groups"))
    sized = F.broadcast(sizes.where("blocks > 0"))  # one row
    block = F.pmod(F.xxhash64("product_id"), "blocks").cast("int")
    products = frequent.join(sized).select("product_id", block.alias("block"), "blocks")
    products = products.withColumn("place", F.row_number().over(Window.partitionBy("block").orderBy("product_id")) - 1)
    # Customers are numbered in several parts of a group at once.
    part = F.pmod(F.xxhash64("customer_id"), F.col("groups") * DEALT).cast("int")
    customers = bought.select("customer_id").distinct().join(sized).select("customer_id", part.alias("part"))
    nth = F.row_number().over(Window.partitionBy("part").orderBy("customer_id")) - 1
    customers = customers.select("customer_id", F.floor(F.col("part") / DEALT).cast("int").alias("group"), (nth * DEALT + F.col("part") % DEALT).alias("who"))

    entries = bought.join(products, "product_id").join(customers, "customer_id")
    tiles = entries.groupBy("group", "block", "blocks").agg(F.array_sort(F.collect_list(F.struct("who", "place"))).alias("entries"))
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    met = tiles.select("group", "block", F.col("entries.who").alias("who"), F.col("entries.place").alias("place"), every)
    # Few bytes make much work here, so tasks are not merged by their size.
    tasks = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    two = met.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
    links = two.repartition(tasks, "low", "high").groupBy("low", "high").applyInArrow(close_products(least_customers), LINKS)

    groups = F.explode(F.sequence(F.lit(0), F.col("groups") - 1)).alias("group")
    into = links.join(sized).select("source", "target", "links", groups).repartition(tasks, "group", "target")
    bought_by = met.repartition(tasks, "group", "other").groupBy("group", "other")
    scores = bought_by.cogroup(into.groupBy("group", "target")).applyInArrow(best_scores(top), SCORES)
    highest = F.rank().over(Window.partitionBy("group", "who").orderBy(F.desc("score")))
    close = scores.withColumn("rank", highest).where(F.col("rank") <= top).drop("rank")
    named = close.join(products.select("block", "place", "product_id"), ["block", "place"]).join(customers, ["group", "who"])
    best = Window.partitionBy("customer_id").orderBy(F.desc("score"), "product_id")
    ranked = named.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return ranked.select("customer_id", "rank", "product_id", "score")
