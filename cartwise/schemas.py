"""Declared schemas of every input and output table.

Readers never infer a schema: a declared ``StructType`` keeps types stable across
files and lets the Parquet reader prune columns before it decodes them.
Timestamps carry no time zone (``TimestampNTZType``), money is ``decimal(18,2)``.
"""

from __future__ import annotations

from pyspark.sql import types as T

_L, _I, _S, _D, _B = T.LongType(), T.IntegerType(), T.StringType(), T.DoubleType(), T.BooleanType()
_TS = T.TimestampNTZType()
_DATE = T.DateType()
MONEY = T.DecimalType(18, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


PURCHASE_LINES = _schema(
    ("seq", _L), ("member_number", _L), ("purchase_date", _S), ("item_description", _S),
    ("source_file", _S), ("received_at", _TS),
)
PRODUCTS = _schema(
    ("product_id", _L), ("name", _S), ("category", _S), ("price", MONEY), ("img", _S),
    ("total_purchases", _L), ("keywords", _S),
)
PRICE_LIST = _schema(("item", _S), ("price", MONEY), ("effective_from", _DATE))
CUSTOMER_PROFILES = _schema(
    ("customer_id", _L), ("age_group", _S), ("location", _S), ("customer_segment", _S),
    ("registration_date", _DATE), ("last_updated", _TS),
)
FACT_TRANSACTIONS = _schema(
    ("transaction_id", _L), ("customer_id", _L), ("product_id", _L), ("time_id", _I),
    ("quantity", _L), ("total_price", MONEY), ("discount", MONEY), ("category", _S),
    ("load_date", _TS),
)
CART_LINES = _schema(("cart_id", _L), ("product_id", _L), ("item", _S), ("price", MONEY), ("quantity", _L))
CART_EVENTS = _schema(("event_id", _L), ("ts", _TS), ("cart_id", _L), ("product_id", _L), ("action", _S))
CO_PURCHASES = _schema(
    ("product_id", _L), ("recommended_product_id", _L), ("match_percentage", _I), ("users_bought", _L),
)
CATEGORY_KEYWORDS = _schema(("priority", _I), ("keyword", _S), ("category", _S))
AGE_WEIGHTS = _schema(("priority", _I), ("age_group", _S), ("category", _S), ("weight", T.DecimalType(4, 1)))
INTENT_PATTERNS = _schema(("priority", _I), ("intent", _S), ("keywords", T.ArrayType(_S)))
LOAD_AUDIT = _schema(
    ("etl_id", _L), ("load_date", _TS), ("table_name", _S), ("records_loaded", _L),
    ("records_rejected", _L), ("status", _S), ("error_message", _S), ("duration_seconds", _D),
    ("end_offset", _L),
)

TABLES: dict[str, T.StructType] = {
    "purchase_lines": PURCHASE_LINES,
    "products": PRODUCTS,
    "price_list": PRICE_LIST,
    "customer_profiles": CUSTOMER_PROFILES,
    "fact_transactions": FACT_TRANSACTIONS,
    "cart_lines": CART_LINES,
    "cart_events": CART_EVENTS,
    "co_purchases": CO_PURCHASES,
    "category_keywords": CATEGORY_KEYWORDS,
    "age_weights": AGE_WEIGHTS,
    "intent_patterns": INTENT_PATTERNS,
    "load_audit": LOAD_AUDIT,
}

# Typed purchase rows produced by the feed parser.
PURCHASES = _schema(
    ("seq", _L), ("member_id", _L), ("purchase_date", _DATE), ("item", _S), ("source_file", _S),
    ("received_at", _TS), ("reject_reason", _S),
)

# Raw CSV layout of the nightly store files.
PURCHASE_CSV = _schema(
    ("seq", _L), ("member_number", _L), ("purchase_date", _S), ("item_description", _S),
)

RULES = _schema(
    ("antecedent", _S), ("consequent", _S), ("users_bought", _L), ("support", _D),
    ("confidence", _D), ("lift", _D),
)
