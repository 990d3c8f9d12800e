"""Feed layouts, the canonical trip record and the rules that identify a trip.

Everything here is plain data: the operators take these names as arguments,
so a new feed layout is a new mapping, not new code.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# Raw column names of the yellow feed, in file order.
YELLOW_COLUMNS = (
    "VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "passenger_count",
    "trip_distance", "RatecodeID", "store_and_fwd_flag", "PULocationID", "DOLocationID",
    "payment_type", "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
    "improvement_surcharge", "total_amount", "congestion_surcharge",
)

# Raw column names of the green feed, in file order.
GREEN_COLUMNS = (
    "VendorID", "lpep_pickup_datetime", "lpep_dropoff_datetime", "store_and_fwd_flag",
    "RatecodeID", "PULocationID", "DOLocationID", "passenger_count", "trip_distance",
    "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "ehail_fee",
    "improvement_surcharge", "total_amount", "payment_type", "trip_type",
    "congestion_surcharge",
)

# The nine canonical trip columns, in output order.
CANONICAL_COLUMNS = (
    "VendorId", "PickUpDateTime", "DropOffDateTime", "PickUpLocationId",
    "DropOffLocationId", "PassengerCount", "TripDistance", "TipAmount", "TotalAmount",
)

# Source column for each canonical column that both feeds share.
SHARED_SOURCES = {
    "VendorId": "VendorID",
    "PickUpLocationId": "PULocationID",
    "DropOffLocationId": "DOLocationID",
    "PassengerCount": "passenger_count",
    "TripDistance": "trip_distance",
    "TipAmount": "tip_amount",
    "TotalAmount": "total_amount",
}


@dataclass(frozen=True)
class FeedLayout:
    """One source layout: its tag, label, raw columns and canonical mapping."""

    tag: str
    name: str
    columns: tuple[str, ...]
    time_prefix: str

    @property
    def sources(self) -> dict[str, str]:
        """Canonical column -> raw column name (matched ignoring case)."""
        mapping = dict(SHARED_SOURCES)
        mapping["PickUpDateTime"] = f"{self.time_prefix}_pickup_datetime"
        mapping["DropOffDateTime"] = f"{self.time_prefix}_dropoff_datetime"
        return {c: mapping[c] for c in CANONICAL_COLUMNS}


YELLOW = FeedLayout("Y", "yellow", YELLOW_COLUMNS, "tpep")
GREEN = FeedLayout("G", "green", GREEN_COLUMNS, "lpep")
FEEDS = {YELLOW.tag: YELLOW, GREEN.tag: GREEN}


def feed_layout(tag: str) -> FeedLayout:
    """The layout for feed tag 'Y' or 'G'; anything else is a ValueError."""
    try:
        return FEEDS[tag]
    except (KeyError, TypeError):
        raise ValueError(f"unknown feed tag {tag!r}; expected 'Y' or 'G'") from None


# Typed Silver schema: the valid and deduplicated tables.
MONEY = T.DecimalType(12, 2)
TYPED_SCHEMA = T.StructType([
    T.StructField("VendorId", T.IntegerType()),
    T.StructField("PickUpDateTime", T.TimestampNTZType()),
    T.StructField("DropOffDateTime", T.TimestampNTZType()),
    T.StructField("PickUpLocationId", T.IntegerType()),
    T.StructField("DropOffLocationId", T.IntegerType()),
    T.StructField("PassengerCount", T.IntegerType()),
    T.StructField("TripDistance", MONEY),
    T.StructField("TipAmount", MONEY),
    T.StructField("TotalAmount", MONEY),
])

TEXT_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in CANONICAL_COLUMNS])

# A trip is identified by these five columns; NULL compares equal to NULL.
TRIP_KEY = ("VendorId", "PickUpDateTime", "DropOffDateTime", "PickUpLocationId",
            "DropOffLocationId")

# Among rows sharing a trip key the survivor is the largest by these columns,
# compared left to right, NULL lowest. They are all the non-key columns, so
# rows still tied are identical.
SURVIVOR_ORDER = ("TotalAmount", "TipAmount", "TripDistance", "PassengerCount")

# Vendor given to valid trips that arrive without one.
DEFAULT_VENDOR = 999

# Wall-clock text format of both time columns.
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

LOCATIONS_SCHEMA = T.StructType([
    T.StructField("LocationId", T.IntegerType()),
    T.StructField("TotalFares", T.DoubleType()),
    T.StructField("TotalTips", T.DoubleType()),
    T.StructField("AverageDistance", T.DoubleType()),
    T.StructField("LocationType", T.StringType()),
])

VENDORS_SCHEMA = T.StructType([
    T.StructField("VendorId", T.IntegerType()),
    T.StructField("TotalFares", T.DoubleType()),
    T.StructField("TotalTips", T.DoubleType()),
    T.StructField("AverageFare", T.DoubleType()),
    T.StructField("AverageTips", T.DoubleType()),
])
