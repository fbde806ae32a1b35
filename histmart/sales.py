"""Table schemas and job specs for the sales warehouse."""

from datetime import date

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructType,
    TimestampNTZType,
)

from histmart.spec import HistorySpec, Lookup, MartSpec, StarSpec, schema_of

# The source system writes this placeholder when the email address is unknown.
PLACEHOLDER_EMAIL = "unbekannt@platzhalter.example"

FLAGS = ("is_marketable", "is_customer", "is_blacklisted", "is_public")

HISTORY = HistorySpec(
    source=schema_of(
        entity_id=LongType(),
        email=StringType(),
        status=StringType(),
        route_category=StringType(),
        phone_type=StringType(),
        ping_result=StringType(),
        ping_date=DateType(),
        is_marketable=IntegerType(),
        is_customer=IntegerType(),
        is_blacklisted=IntegerType(),
        address_class=StringType(),
        is_public=IntegerType(),
    ),
    key=("entity_id",),
    casts={"ping_result": DoubleType(), "ping_date": TimestampNTZType()},
)

ADDRESS = Lookup("address", ("address_class",))
PHONE = Lookup("phone", ("phone_type",))
ROUTE = Lookup("route", ("route_category",))
PING = Lookup("ping", ("ping_result", "ping_date"))
LOOKUPS = (ADDRESS, PHONE, ROUTE, PING)

FACT_SCHEMA = schema_of(
    row_hash=StringType(),
    entity_id=LongType(),
    status=StringType(),
    valid_from=TimestampNTZType(),
    valid_to=TimestampNTZType(),
    **{lookup.id_column: LongType() for lookup in LOOKUPS},
    **dict.fromkeys(FLAGS, IntegerType()),
    valid_from_id=IntegerType(),
    valid_to_id=IntegerType(),
)

MART = MartSpec(
    history=HISTORY,
    star=StarSpec(
        fact_key=("entity_id", "valid_from"),
        fact_columns=tuple(FACT_SCHEMA.fieldNames()),
        lookups=LOOKUPS,
        date_keys={"valid_from_id": "valid_from", "valid_to_id": "valid_to"},
    ),
    customer_attributes=("email",),
    calendar=(date(2025, 1, 1), date(2045, 12, 31)),
)

DELIVERY_SCHEMA = StructType(
    [
        *HISTORY.source,
        *schema_of(
            company_name=StringType(),
            postal_code=StringType(),
            note=StringType(),
            run_ts=TimestampNTZType(),
            landed_at=TimestampNTZType(),
        ),
    ]
)

CUSTOMER_SCHEMA = MART.customer_schema

CORRECTION_SCHEMA = schema_of(
    entity_id=LongType(), email=StringType(), changed_at=TimestampNTZType()
)

DELETED_SCHEMA = schema_of(
    entity_id=LongType(), valid_from=TimestampNTZType(), row_hash=StringType()
)
