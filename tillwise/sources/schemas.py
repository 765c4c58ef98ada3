"""Declared schemas of the raw retail tables.

Jobs read with these schemas instead of inferring them, so a file with a
drifted column type fails at read time rather than giving wrong results.
Money is decimal in the row's own currency; timestamps carry no time zone.
"""

from pyspark.sql.types import (
    BooleanType, DateType, DecimalType, IntegerType, LongType, StringType,
    StructField, StructType, TimestampNTZType,
)

MONEY = DecimalType(12, 2)
RATE = DecimalType(18, 8)


def _schema(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


STORES = _schema(
    ("store_id", LongType()), ("store_code", StringType()), ("store_name", StringType()),
    ("city", StringType()), ("country", StringType()), ("region", StringType()),
    ("currency", StringType()), ("opened_on", DateType()), ("closed_on", DateType()),
    ("floor_sqm", IntegerType()),
)
STAFF = _schema(
    ("staff_id", LongType()), ("store_id", LongType()), ("full_name", StringType()),
    ("job_title", StringType()), ("manager_id", LongType()), ("hired_on", DateType()),
    ("salary", MONEY),
)
PRODUCTS = _schema(
    ("product_id", LongType()), ("sku", StringType()), ("product_name", StringType()),
    ("category", StringType()), ("subcategory", StringType()), ("brand", StringType()),
    ("list_price", MONEY), ("unit_cost", MONEY), ("launched_on", DateType()),
    ("discontinued", BooleanType()),
)
PRODUCT_PRICES = _schema(
    ("product_id", LongType()), ("valid_from", TimestampNTZType()), ("price", MONEY),
)
FX_RATES = _schema(
    ("currency", StringType()), ("rate_date", DateType()), ("usd_per_unit", RATE),
)
SHOPPERS = _schema(
    ("shopper_id", LongType()), ("email", StringType()), ("first_name", StringType()),
    ("last_name", StringType()), ("phone", StringType()), ("birth_date", DateType()),
    ("country", StringType()), ("city", StringType()), ("tier", StringType()),
    ("marketing_opt_in", BooleanType()), ("signup_at", TimestampNTZType()),
)
SHOPPER_CHANGES = _schema(
    ("change_id", LongType()), ("shopper_id", LongType()), ("op", StringType()),
    ("changed_at", TimestampNTZType()), ("email", StringType()), ("city", StringType()),
    ("tier", StringType()), ("country", StringType()),
)
PURCHASES = _schema(
    ("purchase_id", LongType()), ("shopper_id", LongType()), ("store_id", LongType()),
    ("staff_id", LongType()), ("channel", StringType()), ("status", StringType()),
    ("purchased_at", TimestampNTZType()), ("updated_at", TimestampNTZType()),
    ("currency", StringType()), ("coupon_code", StringType()), ("total_amount", MONEY),
)
PURCHASE_LINES = _schema(
    ("purchase_id", LongType()), ("line_no", IntegerType()), ("product_id", LongType()),
    ("quantity", IntegerType()), ("unit_price", MONEY), ("discount", MONEY),
)
REFUNDS = _schema(
    ("refund_id", LongType()), ("purchase_id", LongType()), ("product_id", LongType()),
    ("refunded_at", TimestampNTZType()), ("amount", MONEY), ("currency", StringType()),
    ("reason", StringType()),
)
STOCK_COUNTS = _schema(
    ("store_id", LongType()), ("product_id", LongType()), ("count_date", DateType()),
    ("on_hand", IntegerType()), ("counted_at", TimestampNTZType()),
)
WEB_HITS = _schema(
    ("hit_id", LongType()), ("visitor_id", StringType()), ("shopper_id", LongType()),
    ("event_type", StringType()), ("event_time", TimestampNTZType()),
    ("received_at", TimestampNTZType()), ("url", StringType()), ("referrer", StringType()),
    ("user_agent", StringType()), ("device", StringType()), ("search_term", StringType()),
    ("purchase_id", LongType()), ("payload", StringType()),
)

SCHEMAS = {
    "stores": STORES,
    "staff": STAFF,
    "products": PRODUCTS,
    "product_prices": PRODUCT_PRICES,
    "fx_rates": FX_RATES,
    "shoppers": SHOPPERS,
    "shopper_changes": SHOPPER_CHANGES,
    "purchases": PURCHASES,
    "purchase_lines": PURCHASE_LINES,
    "refunds": REFUNDS,
    "stock_counts": STOCK_COUNTS,
    "web_hits": WEB_HITS,
}
