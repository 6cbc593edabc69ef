"""Explicit schemas for the state record and related tables. Schema inference is never used."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
LONG = LongType()
INT = IntegerType()
DOUBLE = DoubleType()
FLAG = BooleanType()
TIMESTAMP = TimestampNTZType()


def build_schema(*base_schemas: StructType, **fields: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas``, followed by ``fields`` as nullable columns."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in fields.items()]
    )


# State report fields, in the order they appear in a snapshot's state vectors.
STATE = build_schema(
    icao24=TEXT,
    callsign=TEXT,
    origin_country=TEXT,
    time_position=LONG,
    last_contact=LONG,
    longitude=DOUBLE,
    latitude=DOUBLE,
    baro_altitude=DOUBLE,
    on_ground=FLAG,
    velocity=DOUBLE,
    true_track=DOUBLE,
    vertical_rate=DOUBLE,
    sensors=TEXT,
    geo_altitude=DOUBLE,
    squawk=TEXT,
    spi=FLAG,
    position_source=INT,
    category=INT,
)
STATE_COLUMNS = tuple(STATE.names)
MEASURES = ("baro_altitude", "geo_altitude", "velocity", "true_track", "vertical_rate")

HISTORY = build_schema(STATE, ingest_ts=TIMESTAMP)
SNAPSHOTS = build_schema(
    snapshot_id=LONG, feed_id=LONG, fetched_at=TIMESTAMP, http_status=INT, body=TEXT
)
MESSAGES = build_schema(
    sequence_no=LONG,
    publish_id=LONG,
    arrived_at=TIMESTAMP,
    partition_key=TEXT,
    payload=TEXT,
)
RECEIPTS = build_schema(
    publish_id=LONG,
    batch_no=LONG,
    request_time=LONG,
    sent_at=TIMESTAMP,
    batch_size=LONG,
    failed_count=LONG,
)
REQUESTS = build_schema(
    request_id=LONG,
    requested_at=TIMESTAMP,
    search_text=TEXT,
    hide_ground=FLAG,
    selected_icao24=TEXT,
)
BOXES = build_schema(
    box_id=LONG, box_name=TEXT, lamin=DOUBLE, lomin=DOUBLE, lamax=DOUBLE, lomax=DOUBLE
)

# HTTP status code of a successful fetch.
HTTP_OK = 200

# Schema of the aircraft records served to viewers.
SERVED = build_schema(
    icao24=TEXT,
    callsign=TEXT,
    origin_country=TEXT,
    lat=DOUBLE,
    lon=DOUBLE,
    altitude=DOUBLE,
    geo_altitude=DOUBLE,
    velocity=DOUBLE,
    heading=DOUBLE,
    vertical_rate=DOUBLE,
    on_ground=FLAG,
    time_position=LONG,
)
