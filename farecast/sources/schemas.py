"""Declared schemas of every source and of the wide revenue table.

Sources are always read with these schemas, never inferred, so a drifted file
fails at the scan instead of silently changing types downstream.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

MONEY = DecimalType(18, 4)

_SIMPLE_TYPES = {
    "string": StringType(), "int": IntegerType(), "bigint": LongType(), "double": DoubleType(),
    "boolean": BooleanType(), "date": DateType(), "timestamp": TimestampType(),
    "timestamp_ntz": TimestampNTZType(), "decimal(18,4)": MONEY,
}


def _struct(spec: str) -> StructType:
    """A flat schema from 'name type, ...' text (no session needed to build it)."""
    fields = []
    for part in spec.split(", "):
        name, type_name = part.strip().split(" ", 1)
        fields.append(StructField(name, _SIMPLE_TYPES[type_name.strip()]))
    return StructType(fields)


FACT_REVENUE = _struct(
    "id string, data_category string, data_source string, year int, date timestamp_ntz, "
    "source_wind double, destination_wind double, source_humidity double, "
    "destination_humidity double, revenue decimal(18,4), source_id bigint, destination_id bigint, "
    "customer_type_id bigint, product_type_id bigint, flight_id bigint, price_type_id bigint, "
    "promocode_id bigint, currency_id bigint"
)

DIM_LOCATION = _struct("location_id bigint, location_name string, city_name string, country string")
DIM_CUSTOMER_TYPE = _struct("id bigint, description string")
DIM_PRODUCT = _struct("product_id bigint, description string")
DIM_FLIGHT = _struct("flight_id bigint, description string")
DIM_PRICE = _struct("price_id bigint, description string")
DIM_PROMOTION = _struct("price_id bigint, description string")
DIM_CURRENCY = _struct("currency_id bigint, description string")

# The wide table's column names, in CSV order; the feed carries them by position.
WIDE_COLUMNS = [
    "id", "data_category", "data_source", "year", "source", "destination", "flight",
    "price_type", "promocode", "customer_type", "product_type", "source_wind",
    "destination_wind", "source_humidity", "destination_humidity", "date_time", "revenue",
    "description",
]

REVENUE_FEED = StructType([StructField(f"_c{i}", StringType()) for i in range(len(WIDE_COLUMNS))])

WIDE_REVENUE = StructType([
    StructField("id", StringType()),
    StructField("data_category", StringType()),
    StructField("data_source", StringType()),
    StructField("year", IntegerType()),
    StructField("source", StringType()),
    StructField("destination", StringType()),
    StructField("flight", StringType()),
    StructField("price_type", StringType()),
    StructField("promocode", StringType()),
    StructField("customer_type", StringType()),
    StructField("product_type", StringType()),
    StructField("source_wind", DoubleType()),
    StructField("destination_wind", DoubleType()),
    StructField("source_humidity", DoubleType()),
    StructField("destination_humidity", DoubleType()),
    StructField("date_time", TimestampNTZType()),
    StructField("revenue", MONEY),
    StructField("description", StringType()),
])

API_RESPONSES = _struct(
    "response_id bigint, endpoint string, origin string, destination string, departure_date date, "
    "fetched_at timestamp_ntz, http_status int, body string"
)

SOCIAL_POSTS = StructType([
    StructField("post_id", LongType()),
    StructField("user", StructType([
        StructField("screen_name", StringType()),
        StructField("location", StringType()),
    ])),
    StructField("text", StringType()),
    StructField("truncated", BooleanType()),
    StructField("extended_tweet", StructType([StructField("full_text", StringType())])),
    StructField("created_at", TimestampType()),
    StructField("lang", StringType()),
    StructField("received_at", TimestampType()),
])

REVENUE_UPDATES = _struct(
    "batch_id bigint, id string, op string, data_category string, year int, source string, "
    "destination string, customer_type string, source_wind string, changed_at timestamp_ntz"
)

# Body of a fare-search response.
FARE_BODY = StructType([
    StructField("pricedItinerary", ArrayType(StructType([
        StructField("numSeats", IntegerType()),
        StructField("pricingInfo", StructType([
            StructField("ticketingAirline", StringType()),
            StructField("totalFare", DoubleType()),
        ])),
        StructField("slice", ArrayType(StructType([StructField("uniqueSliceId", StringType())]))),
    ]))),
    StructField("currency", StringType()),
])

# Body of a 5-day, 3-hourly weather forecast response.
WEATHER_BODY = StructType([
    StructField("list", ArrayType(StructType([
        StructField("dt", LongType()),
        StructField("dt_txt", StringType()),
        StructField("wind", StructType([
            StructField("speed", DoubleType()),
            StructField("deg", DoubleType()),
        ])),
        StructField("main", StructType([StructField("humidity", DoubleType())])),
    ]))),
    StructField("city", StructType([StructField("name", StringType())])),
])

SOURCE_SCHEMAS = {
    "fact_revenue": FACT_REVENUE,
    "dim_location": DIM_LOCATION,
    "dim_customer_type": DIM_CUSTOMER_TYPE,
    "dim_product": DIM_PRODUCT,
    "dim_flight": DIM_FLIGHT,
    "dim_price": DIM_PRICE,
    "dim_promotion": DIM_PROMOTION,
    "dim_currency": DIM_CURRENCY,
    "revenue_feed": REVENUE_FEED,
    "api_responses": API_RESPONSES,
    "social_posts": SOCIAL_POSTS,
    "revenue_updates": REVENUE_UPDATES,
}

WAREHOUSE_TABLES = [
    "fact_revenue", "dim_location", "dim_customer_type", "dim_product", "dim_flight",
    "dim_price", "dim_promotion", "dim_currency",
]
