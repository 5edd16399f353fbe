"""Declared schemas of every table the library reads or writes.

Schemas are declared, never inferred: a source that lacks a column, or carries
one of another type, fails the read instead of silently changing the plan.
"""

import re

from pyspark.sql import types as T


_TYPES = {
    "string": T.StringType(),
    "boolean": T.BooleanType(),
    "smallint": T.ShortType(),
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "double": T.DoubleType(),
    "date": T.DateType(),
    "timestamp_ntz": T.TimestampNTZType(),
}


def _type(name: str) -> T.DataType:
    match = re.fullmatch(r"decimal\((\d+),(\d+)\)", name)
    if match:
        return T.DecimalType(int(match.group(1)), int(match.group(2)))
    return _TYPES[name]


def ddl(spec: str) -> T.StructType:
    """Build a nullable StructType from a flat ``name type, name type`` list."""
    fields = []
    for part in re.split(r",\s+(?![^()]*\))", spec.strip()):
        name, type_name = part.split()
        fields.append(T.StructField(name, _type(type_name), True))
    return T.StructType(fields)


TRANSACTIONS_RAW = ddl(
    "transaction_id string, timestamp timestamp_ntz, customer_id string, product_id string, "
    "product_name string, category string, region string, channel string, payment_method string, "
    "unit_price_ghs double, quantity int, discount_pct double, salesperson_id string, store_id string, "
    "cost_ratio double, extracted_at timestamp_ntz"
)

SALE_EVENTS = ddl(
    "msg_id bigint, topic_partition int, received_at timestamp_ntz, msg_key string, payload string"
)

SALES_ORDERS = ddl(
    "order_id bigint, customer_id bigint, salesperson_id bigint, order_date string, "
    "order_status string, payment_method string, delivery_region string"
)

ORDER_ITEMS = ddl(
    "item_id bigint, order_id bigint, product_id bigint, quantity bigint, unit_price double, "
    "discount_pct double"
)

CUSTOMERS = ddl(
    "customer_id bigint, first_name string, last_name string, email string, phone string, "
    "region string, city string, gender string, age bigint, joined_date string"
)

PRODUCTS = ddl(
    "product_id bigint, product_name string, category string, unit_price double, cost_price double, "
    "stock_qty bigint"
)

SALESPERSONS = ddl(
    "salesperson_id bigint, full_name string, region string, hire_date string, base_salary_ghs double"
)

# The sales fact: one row per sale, keyed by transaction_id, 31 columns in this order.
FACT_SALES = ddl(
    "transaction_id string, timestamp timestamp_ntz, sale_date date, sale_month smallint, "
    "sale_quarter smallint, sale_year smallint, sale_hour smallint, day_of_week string, "
    "is_weekend boolean, customer_id string, product_id string, product_name string, category string, "
    "region string, channel string, payment_method string, salesperson_id string, store_id string, "
    "unit_price_ghs decimal(12,2), quantity smallint, discount_pct decimal(5,2), "
    "gross_revenue_ghs decimal(14,2), discount_amount_ghs decimal(14,2), net_revenue_ghs decimal(14,2), "
    "cost_ghs decimal(14,2), gross_profit_ghs decimal(14,2), profit_margin_pct decimal(6,2), "
    "is_high_value boolean, is_discounted boolean, revenue_tier string, processed_at timestamp_ntz"
)

FACT_ITEMS = ddl(
    "item_id bigint, order_id bigint, product_id bigint, quantity bigint, category string, "
    "gross_revenue decimal(14,2), discount_amount decimal(14,2), net_revenue decimal(14,2), "
    "gross_profit decimal(14,2)"
)

FACT_ORDERS = ddl(
    "order_id bigint, customer_id bigint, order_date timestamp_ntz, order_year int, order_month int, "
    "order_month_name string, order_status string, payment_method string, delivery_region string, "
    "salesperson_name string, total_net decimal(14,2), total_profit decimal(14,2), "
    "total_discount decimal(14,2)"
)

# Fields of one sale event as the producer sends them in the JSON payload.
SALE_EVENT_PAYLOAD = ddl(
    "event_id string, transaction_id string, timestamp string, category string, region string, "
    "channel string, payment_method string, unit_price_ghs double, quantity int, discount_pct double, "
    "gross_revenue double, net_revenue double, gross_profit double, is_high_value boolean, "
    "is_discounted boolean, margin_ratio double"
)

# The fifteen fields of a sale event written to alerts and the audit log.
EVENT_FIELDS = [
    "event_id", "transaction_id", "timestamp", "category", "region", "channel", "payment_method",
    "unit_price_ghs", "quantity", "discount_pct", "gross_revenue", "net_revenue", "gross_profit",
    "is_high_value", "is_discounted",
]

SALE_EVENT = ddl(
    "event_id string, transaction_id string, timestamp timestamp_ntz, category string, region string, "
    "channel string, payment_method string, unit_price_ghs double, quantity int, discount_pct double, "
    "gross_revenue double, net_revenue double, gross_profit double, is_high_value boolean, "
    "is_discounted boolean"
)
