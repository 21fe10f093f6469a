"""Explicit schemas for raw and cleaned orders. Input is never read with an inferred schema."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Order statuses with special handling. Status is free text: other values occur and are preserved.
COMPLETED = "COMPLETED"
CANCELLED = "CANCELLED"
RETURNED = "RETURNED"
PENDING = "PENDING"

# Placeholders that replace a blank name or city during cleaning.
UNKNOWN_CUSTOMER = "Unknown Customer"
UNKNOWN_CITY = "Unknown City"

PRICE_TYPE = DecimalType(18, 6)
FRACTION_TYPE = DecimalType(9, 6)
# Wide enough for any price * quantity * discount, so no order can overflow it.
MONEY_TYPE = DecimalType(28, 2)
MONEY_TOTAL_TYPE = DecimalType(38, 2)


def build_schema(*parts: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of `parts`, followed by the named `columns`."""
    base_fields = [field for part in parts for field in part]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Timestamps are UTC values stored as TIMESTAMP_NTZ, so no result depends on the session time zone.
ORDER_SCHEMA = build_schema(
    order_id=StringType(),
    customer_id=StringType(),
    customer_name=StringType(),
    city=StringType(),
    category=StringType(),
    product_name=StringType(),
    unit_price=PRICE_TYPE,
    quantity=IntegerType(),
    discount_percent=FRACTION_TYPE,
    payment_method=StringType(),
    order_status=StringType(),
    order_timestamp=TimestampNTZType(),
)
ORDER_COLUMNS = tuple(ORDER_SCHEMA.names)

# `category` comes last, matching where Spark puts the partition column when reading the lake.
CLEAN_ORDER_SCHEMA = build_schema(
    StructType([field for field in ORDER_SCHEMA if field.name != "category"]),
    gross_amount=MONEY_TYPE,
    discount_amount=MONEY_TYPE,
    net_revenue=MONEY_TYPE,
    is_successful_sale=BooleanType(),
    order_date=DateType(),
    order_month=StringType(),
    order_hour=IntegerType(),
    category=StringType(),
)

ARRIVAL_SCHEMA = build_schema(
    build_schema(arrival_id=LongType(), received_at=TimestampNTZType()), ORDER_SCHEMA
)

UPDATE_SCHEMA = build_schema(
    build_schema(
        update_id=LongType(),
        updated_at=TimestampNTZType(),
        received_at=TimestampNTZType(),
    ),
    ORDER_SCHEMA,
)

EXPORT_LINE_SCHEMA = build_schema(
    file_id=LongType(), line_no=LongType(), line_text=StringType()
)

ACCOUNT_SCHEMA = build_schema(
    customer_id=StringType(),
    customer_name=StringType(),
    home_city=StringType(),
    segment=StringType(),
    signup_date=DateType(),
    merged_into=StringType(),
    erasure_requested_on=DateType(),
)

CATALOG_ENTRY_SCHEMA = build_schema(
    product_name=StringType(), category=StringType(), list_price=PRICE_TYPE
)
