"""Which products each customer is most likely to buy next, learned from what customers bought after what.

A product's score is its share of all purchases, times how much more often than by chance it was bought after each
product that the customer already has. Products bought again and again so keep their place in the list. Where purchases
have nothing to do with each other, everybody is recommended what sells best.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesledger.operators.order_facts import COMPLETED, with_status
from salesledger.session import materialize

# Accounts that many people share: their purchases count as sales, but do not follow from each other.
SHARED_ACCOUNTS = (1,)
# Purchases by chance that are added to every count of followers, so that a few of them weigh little.
PRIOR = 5.0
# Standard deviations by which followers must differ from chance, and the least factor worth keeping, up or down.
SURPRISE, LEAST_FACTOR = 4.0, 1.2


def purchases(items: DataFrame, fact_orders: DataFrame) -> DataFrame:
    """(customer_id, product_id, orders): how many orders of a customer hold a product."""
    bought = items.select("order_id", "product_id").distinct().join(fact_orders.select("order_id", "customer_id"), "order_id")
    return bought.groupBy("customer_id", "product_id").agg(F.count("*").alias("orders"))


def next_orders(orders: DataFrame) -> DataFrame:
    """(order_id, next_order) for every dated order of ``orders`` that its customer followed by another.

    Orders are put in line within each day, and days within each customer, so a customer with very many orders is
    spread over tasks.
    """
    dated = orders.where("order_date IS NOT NULL AND customer_id IS NOT NULL").select(
        "customer_id", F.to_date("order_date").alias("day"), "order_date", "order_id")
    days = dated.groupBy("customer_id", "day").agg(F.min(F.struct("order_date", "order_id"))["order_id"].alias("first"))
    after = days.withColumn("tomorrow", F.lead("first").over(Window.partitionBy("customer_id").orderBy("day"))).drop("first")
    today = F.lead("order_id").over(Window.partitionBy("customer_id", "day").orderBy("order_date", "order_id"))
    return dated.withColumn("today", today).join(after, ["customer_id", "day"]).select(
        "order_id", F.coalesce("today", "tomorrow").alias("next_order")).where("next_order IS NOT NULL")


def followers(items: DataFrame, orders: DataFrame) -> DataFrame:
    """(product_id, next_id, times, by_chance): how often an order with ``next_id`` came right after one with ``product_id``.

    ``by_chance`` is that number if what is bought did not depend on what was bought before. Pairs that never came in this
    order have no row. ``orders`` are completed ones; an order's products are paired with those of one other order only.
    """
    held = items.select("order_id", "product_id").distinct()
    earlier = held.join(next_orders(orders), "order_id").select("next_order", "product_id")
    later = held.select(F.col("order_id").alias("next_order"), F.col("product_id").alias("next_id"))
    counts = materialize(earlier.join(later, "next_order").groupBy("product_id", "next_id").agg(F.count("*").alias("times")))
    before = counts.groupBy("product_id").agg(F.sum("times").alias("before"))
    after = counts.groupBy("next_id").agg(F.sum("times").alias("after"))
    total = F.lit(counts.agg(F.sum("times")).first()[0]).cast("double")
    return counts.join(before, "product_id").join(after, "next_id").select(
        "product_id", "next_id", "times", (F.col("before") * F.col("after") / total).alias("by_chance"))


def recommend_products(bought: DataFrame, following: DataFrame, customers: DataFrame, products: DataFrame, top: int = 5) -> DataFrame:
    """The ``top`` catalog products for each customer, best first, with the earlier purchase that speaks most for each.

    ``bought`` and ``following`` come from the functions above. ``because_of`` is null for a product that is recommended
    for its sales alone, as all are to customers without orders. Products that were never sold are not recommended.
    """
    catalog = products.select(F.col("product_id").alias("next_id"))
    sold = bought.groupBy(F.col("product_id").alias("next_id")).agg(F.sum("orders").alias("orders")).join(catalog, "next_id")
    everything = sold.agg(F.sum("orders")).first()[0]
    share = sold.select("next_id", (F.col("orders") / F.lit(everything).cast("double")).alias("share"))

    factor = (F.col("times") + PRIOR) / (F.col("by_chance") + PRIOR)
    telling = following.withColumn("weight", F.log(factor)).where(
        (F.abs(F.col("times") - F.col("by_chance")) >= SURPRISE * F.sqrt(F.col("by_chance") + 1))
        & (F.abs("weight") >= F.log(F.lit(LEAST_FACTOR))))
    reason = F.max(F.when(F.col("weight") > 0, F.struct("weight", "product_id")))["product_id"]
    scored = (
        bought.select("customer_id", "product_id").join(telling, "product_id")
        .groupBy("customer_id", "next_id").agg(F.sum("weight").alias("weight"), reason.alias("because_of"))
        .join(share, "next_id")
    )
    # A customer's list is at most as long as the catalog.
    choice = F.struct((-F.col("share") * F.exp("weight")).alias("score"), F.col("next_id").alias("product_id"), "because_of")
    own = scored.groupBy("customer_id").agg(F.collect_list(choice).alias("own"))

    # The best sellers stand in for products without a weight; as many are needed as one customer can have weights, and ``top``.
    longest = own.agg(F.max(F.size("own"))).first()[0] or 0
    best = share.orderBy(F.desc("share"), "next_id").limit(longest + top).collect()
    sellers = F.arrays_zip(F.lit([-row.share for row in best]).cast("array<double>").alias("score"),
                           F.lit([row.next_id for row in best]).cast("array<bigint>").alias("product_id"))
    mine = F.coalesce("own", F.array().cast(own.schema["own"].dataType))
    others = F.slice(F.filter(sellers, lambda s: ~F.array_contains(F.col("mine.product_id"), s["product_id"])), 1, top)
    unweighted = F.transform(others, lambda s: F.struct(s["score"].alias("score"), s["product_id"].alias("product_id"),
                                                        F.lit(None).cast("bigint").alias("because_of")))
    registered = customers.select("customer_id").where(~F.col("customer_id").isin(*SHARED_ACCOUNTS))
    return (
        registered.join(own, "customer_id", "left").withColumn("mine", mine)
        .select("customer_id", F.posexplode(F.slice(F.array_sort(F.concat("mine", unweighted)), 1, top)).alias("place", "choice"))
        .select("customer_id", (F.col("place") + 1).alias("rank"), "choice.product_id", (-F.col("choice.score")).alias("score"), "choice.because_of")
        .join(products.select("product_id", "product_name", "category"), "product_id")
        .select("customer_id", "rank", "product_id", "product_name", "category", "score", "because_of")
    )


def product_recommendations(items: DataFrame, fact_orders: DataFrame, customers: DataFrame, products: DataFrame, top: int = 5) -> DataFrame:
    """Recommendations for every customer but the shared accounts, from completed order lines."""
    personal = with_status(fact_orders, COMPLETED).where(~F.col("customer_id").isin(*SHARED_ACCOUNTS))
    return recommend_products(materialize(purchases(items, fact_orders)), followers(items, personal), customers, products, top)
