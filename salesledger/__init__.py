"""Retail revenue analytics on Spark.

Three workloads that do not feed each other:

* store transactions: read the daily extract, enrich every sale with calendar,
  revenue and profit measures, load it into the sales fact table, stage it and
  build the category, region, channel and monthly marts;
* the order system: build order and order-line facts from the order database
  and write the business reports;
* live sales: parse the sale-event topic with Structured Streaming and keep
  alerts, running metrics and an audit log.

Every operator is a ``DataFrame -> DataFrame`` function made of Spark's own
expressions, so plans stay inside Catalyst and whole-stage code generation.
"""

__version__ = "0.1.0"
