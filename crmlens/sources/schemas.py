"""Declared schemas of the raw tables.

Reading with a declared schema keeps customer ids as text (leading zeros
matter) and money as decimal(18,2), whatever the files' own metadata says.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MONEY = DecimalType(18, 2)


def _schema(*fields) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


SALE_RECORDS = _schema(
    ("sale_id", LongType()),
    ("line_no", IntegerType()),
    ("store_id", LongType()),
    ("customer_id", StringType()),
    ("sale_date", DateType()),
    ("record_type", StringType()),
    ("sale_type", StringType()),
    ("category", StringType()),
    ("product_code", StringType()),
    ("amount", MONEY),
    ("discount", MONEY),
    ("cost_amount", MONEY),
    ("loaded_at", TimestampType()),
)

CUSTOMER_RECORDS = _schema(
    ("record_id", LongType()),
    ("customer_id", StringType()),
    ("full_name", StringType()),
    ("sex", StringType()),
    ("birth_date", DateType()),
    ("state", StringType()),
    ("city", StringType()),
    ("email", StringType()),
    ("phone", StringType()),
    ("is_anonymized", BooleanType()),
    ("anonymized_on", DateType()),
    ("signup_date", DateType()),
    ("consent_marketing", BooleanType()),
    ("home_store_id", LongType()),
    ("updated_at", TimestampType()),
)

CAMPAIGN_EVENTS = _schema(
    ("event_id", LongType()),
    ("campaign_id", StringType()),
    ("customer_id", StringType()),
    ("channel", StringType()),
    ("event_type", StringType()),
    ("event_ts", TimestampType()),
    ("received_at", TimestampType()),
    ("revenue", MONEY),
    ("payload", StringType()),
)

STORES = _schema(
    ("store_id", LongType()),
    ("store_name", StringType()),
    ("city", StringType()),
    ("state", StringType()),
    ("store_format", StringType()),
    ("opened_on", DateType()),
    ("closed_on", DateType()),
)

UF_REGIONS = _schema(
    ("state", StringType()),
    ("state_name", StringType()),
    ("region", StringType()),
)

# The marketing sheet is kept as typed text; parsing happens in budget.py.
MEDIA_BUDGET = _schema(
    ("entry_no", LongType()),
    ("month_ref", StringType()),
    ("media_cost", StringType()),
    ("channel", StringType()),
    ("sheet", StringType()),
)

BUDGET_EDITS = _schema(
    ("edit_id", LongType()),
    ("month_ref", DateType()),
    ("media_cost", MONEY),
    ("edited_at", TimestampType()),
)

TABLES = {
    "sale_records": SALE_RECORDS,
    "customer_records": CUSTOMER_RECORDS,
    "campaign_events": CAMPAIGN_EVENTS,
    "stores": STORES,
    "uf_regions": UF_REGIONS,
    "media_budget": MEDIA_BUDGET,
    "budget_edits": BUDGET_EDITS,
}
