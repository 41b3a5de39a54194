"""Declared schemas of the warehouse's inputs and main tables. Every column is nullable."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
STRING = StringType()
TIMESTAMP = TimestampType()

# The default markets. Wide-format series use the lowercase market names as column names.
MARKETS = ("Austin", "Boston", "LA")


def build_schema(**types: DataType) -> StructType:
    """Build a schema from column names and types, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


LISTINGS_SCHEMA = build_schema(
    id=BIGINT,
    name=STRING,
    host_id=BIGINT,
    host_name=STRING,
    neighbourhood_group=STRING,
    neighbourhood=STRING,
    latitude=DOUBLE,
    longitude=DOUBLE,
    room_type=STRING,
    price=DOUBLE,
    minimum_nights=BIGINT,
    number_of_reviews=BIGINT,
    last_review=DATE,
    reviews_per_month=DOUBLE,
    calculated_host_listings_count=BIGINT,
    availability_365=BIGINT,
    city=STRING,
    market=STRING,
    scraped_at=TIMESTAMP,
)
LISTING_CALENDAR_SCHEMA = build_schema(
    listing_id=BIGINT,
    date=DATE,
    available=BOOLEAN,
    price=DOUBLE,
    minimum_nights=BIGINT,
    maximum_nights=BIGINT,
    market=STRING,
    scraped_at=TIMESTAMP,
)
LISTING_REVIEWS_SCHEMA = build_schema(
    listing_id=BIGINT, date=DATE, market=STRING, scraped_at=TIMESTAMP
)
NEIGHBOURHOODS_SCHEMA = build_schema(
    neighbourhood=STRING, neighbourhood_group=STRING, market=STRING
)
RENT_SERIES_SCHEMA = build_schema(
    date=DATE, usa=DOUBLE, austin=DOUBLE, boston=DOUBLE, la=DOUBLE, city=STRING
)
HOME_VALUE_SERIES_SCHEMA = build_schema(
    date=DATE, austin=DOUBLE, boston=DOUBLE, la=DOUBLE, city=STRING
)
INVENTORY_SERIES_SCHEMA = build_schema(
    date=DATE, austin=BIGINT, boston=BIGINT, la=BIGINT, city=STRING
)
CSV_DELIVERIES_SCHEMA = build_schema(
    file_id=BIGINT, entity=STRING, market=STRING, delivered_at=TIMESTAMP, content=STRING
)

INPUT_SCHEMAS = {
    "listings": LISTINGS_SCHEMA,
    "listing_calendar": LISTING_CALENDAR_SCHEMA,
    "listing_reviews": LISTING_REVIEWS_SCHEMA,
    "neighbourhoods": NEIGHBOURHOODS_SCHEMA,
    "rent_series": RENT_SERIES_SCHEMA,
    "home_value_series": HOME_VALUE_SERIES_SCHEMA,
    "inventory_series": INVENTORY_SERIES_SCHEMA,
    "csv_deliveries": CSV_DELIVERIES_SCHEMA,
}

MART_APARTMENT_SCHEMA = build_schema(
    listing_id=BIGINT,
    city=STRING,
    host_id=BIGINT,
    name=STRING,
    room_type=STRING,
    price=DOUBLE,
    minimum_nights=BIGINT,
    maximum_nights=BIGINT,
    availability_365=BIGINT,
    number_of_reviews=BIGINT,
    last_review=DATE,
    reviews_per_month=DOUBLE,
)
CLEANSED_APARTMENT_SCHEMA = build_schema(
    host_id=BIGINT,
    listing_id=BIGINT,
    name=STRING,
    room_type=STRING,
    city=STRING,
    price=DOUBLE,
    min_night=BIGINT,
    max_night=BIGINT,
    availability=BIGINT,
    number_of_reviews=BIGINT,
    last_review=DATE,
    reviews_per_month=DOUBLE,
)
CLEANSED_HOST_SCHEMA = build_schema(
    host_id=BIGINT, host_name=STRING, listings_count=BIGINT
)


@dataclass(frozen=True)
class Entity:
    """A type of delivered CSV file and its typed target table."""

    name: str
    table: str
    multiline: bool = False

    @property
    def fields(self) -> StructType:
        """The schema of the CSV columns, excluding file-level metadata (market, capture time)."""
        table_fields = INPUT_SCHEMAS[self.table]
        return StructType(
            [f for f in table_fields if f.name not in ("market", "scraped_at")]
        )


ENTITIES = {
    entity.name: entity
    for entity in (
        Entity("listings", "listings", multiline=True),
        Entity("calendar", "listing_calendar"),
        Entity("reviews", "listing_reviews", multiline=True),
        Entity("neighbourhoods", "neighbourhoods", multiline=True),
        Entity("rental", "rent_series"),
        Entity("homevalue", "home_value_series"),
        Entity("inventory", "inventory_series"),
    )
}
