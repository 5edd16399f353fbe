"""Which products to order, when and how many, from a forecast made for demand that comes and goes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Weight of the newest week in the smoothed chance of a sale and in the smoothed size of one.
CHANCE_WEIGHT, SIZE_WEIGHT = 0.1, 0.1
# Standard deviations of demand held in reserve; 1.645 covers 95 % of lead times.
SAFETY_FACTOR = 1.645


def weekly_demand(items: DataFrame, orders: DataFrame) -> DataFrame:
    """(product_id, weeks): units sold in each full week up to the last order date, oldest first, weeks without sales as 0.

    ``items(order_id, product_id, quantity)`` are the lines to count; orders without a date have no week.
    """
    span = orders.agg(F.min("order_date").cast("date").alias("first"), F.max("order_date").cast("date").alias("last")).first()
    count = ((span["last"] - span["first"]).days + 1) // 7 if span["last"] else 0
    # Weeks are counted back from the last day, so that the newest one is whole.
    back = F.floor(F.datediff(F.lit(span["last"]), F.col("order_date").cast("date")) / 7)
    dated = orders.where(F.col("order_date").isNotNull()).select("order_id", (count - 1 - back).cast("int").alias("week"))
    sold = items.join(dated.where("week >= 0"), "order_id").groupBy("product_id", "week").agg(F.sum("quantity").alias("units"))
    by_week = F.map_from_entries(F.collect_list(F.struct("week", F.col("units").cast("double"))))
    every = F.sequence(F.lit(0), F.lit(count - 1)) if count else F.array().cast("array<int>")
    return sold.groupBy("product_id").agg(by_week.alias("sold")).select(
        "product_id", F.transform(every, lambda week: F.coalesce(F.element_at("sold", week), F.lit(0.0))).alias("weeks"))


def demand_forecast(weeks: Column) -> Column:
    """Struct (mean, deviation) of the coming week's units, from an array of past weeks.

    The chance that a week has sales and the size of its sales are smoothed apart. The chance also falls in weeks without
    sales, so the forecast of a product that went out of use fades. The deviation is that of the forecasts made on the way.
    """
    active = F.filter(weeks, lambda x: x > 0)
    total = F.aggregate(weeks, F.lit(0.0), lambda a, x: a + x)
    start = F.struct(
        F.coalesce(F.try_divide(F.size(active), F.size(weeks)), F.lit(0.0)).alias("chance"),
        F.coalesce(F.try_divide(total, F.size(active)), F.lit(0.0)).alias("size"),
        F.lit(0.0).alias("squares"))

    def step(state: Column, x: Column) -> Column:
        error = x - state["chance"] * state["size"]
        return F.struct(
            (state["chance"] + CHANCE_WEIGHT * ((x > 0).cast("double") - state["chance"])).alias("chance"),
            F.when(x > 0, state["size"] + SIZE_WEIGHT * (x - state["size"])).otherwise(state["size"]).alias("size"),
            (state["squares"] + error * error).alias("squares"))

    return F.aggregate(weeks, start, step, lambda s: F.struct(
        (s["chance"] * s["size"]).alias("mean"),
        F.sqrt(F.coalesce(F.try_divide(s["squares"], F.size(weeks)), F.lit(0.0))).alias("deviation")))


def reorder_plan(demand: DataFrame, products: DataFrame, lead_weeks: int = 4, cover_weeks: int = 8) -> DataFrame:
    """One row per catalog product: forecast, reserve, the week to order in (0 is now) and the quantity to order then.

    A product is ordered when its stock falls to what the ``lead_weeks`` until delivery are expected to take, plus a
    reserve against demand above the forecast. An order then covers another ``cover_weeks``. Products without sales are
    never ordered (null week, quantity 0); an unknown stock counts as none.
    """
    forecast = demand.select("product_id", demand_forecast(F.col("weeks")).alias("f"))
    stock = F.greatest(F.coalesce("stock_qty", F.lit(0)), F.lit(0))
    planned = (
        products.select("product_id", "product_name", "category", stock.alias("stock_qty")).join(forecast, "product_id", "left")
        .withColumn("weekly_demand", F.coalesce("f.mean", F.lit(0.0)))
        .withColumn("safety_stock", F.ceil(SAFETY_FACTOR * lead_weeks**0.5 * F.coalesce("f.deviation", F.lit(0.0))))
        .withColumn("reorder_point", F.ceil(F.col("weekly_demand") * lead_weeks) + F.col("safety_stock"))
    )
    weeks = F.floor(F.greatest(F.col("stock_qty") - F.col("reorder_point"), F.lit(0)) / F.col("weekly_demand"))
    left = F.least("stock_qty", "reorder_point")
    sells = F.col("weekly_demand") > 0
    return planned.select(
        "product_id", "product_name", "category", "stock_qty", F.round("weekly_demand", 2).alias("weekly_demand"),
        "safety_stock", "reorder_point", F.when(sells, weeks).alias("order_in_weeks"),
        F.when(sells, F.col("reorder_point") + F.ceil(F.col("weekly_demand") * cover_weeks) - left).otherwise(0).alias("order_quantity"),
    )
