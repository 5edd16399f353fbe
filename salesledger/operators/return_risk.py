"""Return-risk scores of open orders, from a logistic regression on past completed and returned orders."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesledger.functions.text import clean_label
from salesledger.session import materialize

CATEGORICAL = ("payment", "region")
NUMERIC = ("log_net", "discount_share", "lines", "units", "categories", "month")


def order_features(fact_orders: DataFrame, fact_items: DataFrame) -> DataFrame:
    """Per order: status class, basket size and mix, discount share, value, payment, region and month."""
    baskets = fact_items.groupBy("order_id").agg(
        F.count("*").alias("lines"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("double").alias("units"),
        F.count_distinct("category").cast("double").alias("categories"),
    )
    status = F.lower(F.trim(F.col("order_status")))
    joined = fact_orders.join(baskets, "order_id", "left")
    return joined.select(
        "order_id", "customer_id", "order_status",
        F.when(status == "returned", 1.0).when(status == "completed", 0.0).alias("label"),
        (status == "pending").alias("is_open"),
        F.log1p(F.greatest(F.col("total_net").cast("double"), F.lit(0.0))).alias("log_net"),
        F.coalesce(F.try_divide(F.col("total_discount"), F.col("total_net") + F.col("total_discount")).cast("double"),
                   F.lit(0.0)).alias("discount_share"),
        F.coalesce(F.col("lines"), F.lit(0)).cast("double").alias("lines"),
        F.coalesce(F.col("units"), F.lit(0.0)).alias("units"),
        F.coalesce(F.col("categories"), F.lit(0.0)).alias("categories"),
        F.coalesce(F.col("order_month"), F.lit(0)).cast("double").alias("month"),
        F.coalesce(clean_label(F.col("payment_method")), F.lit("?")).alias("payment"),
        F.coalesce(clean_label(F.col("delivery_region")), F.lit("?")).alias("region"),
    )


def risk_model() -> Pipeline:
    """Logistic regression over one-hot payment and region plus basket measures."""
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_i", handleInvalid="keep") for c in CATEGORICAL]
    encoder = OneHotEncoder(inputCols=[f"{c}_i" for c in CATEGORICAL], outputCols=[f"{c}_v" for c in CATEGORICAL],
                            handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[*NUMERIC, *[f"{c}_v" for c in CATEGORICAL]], outputCol="features")
    classifier = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)
    return Pipeline(stages=[*indexers, encoder, assembler, classifier])


def return_probability(model: PipelineModel) -> Column:
    """The fitted model as one expression over the order features.

    Each label has a weight, and the last weight of a column is that of labels which were not seen in the past.
    """
    *indexers, encoder, _, classifier = model.stages
    weights = iter(classifier.coefficients.toArray().tolist())
    score = F.lit(classifier.intercept)
    for name in NUMERIC:
        score += F.col(name) * next(weights)
    for name, indexer, size in zip(CATEGORICAL, indexers, encoder.categorySizes, strict=True):
        *known, unseen = [next(weights) for _ in range(size)]
        weight = F.lit(unseen)
        for label, value in zip(indexer.labels, known, strict=True):
            weight = F.when(F.col(name) == label, value).otherwise(weight)
        score += weight
    return 1 / (1 + F.exp(-score))


def return_risk_scores(fact_orders: DataFrame, fact_items: DataFrame) -> DataFrame:
    """Each open order's probability of being returned, learned from completed and returned orders."""
    features = materialize(order_features(fact_orders, fact_items))
    training = features.where(F.col("label").isNotNull())
    model = risk_model().fit(training)
    return features.where("is_open").select(
        "order_id", "customer_id", "order_status",
        F.round(return_probability(model), 4).alias("return_probability"),
    ).orderBy(F.col("return_probability").desc(), "order_id")
