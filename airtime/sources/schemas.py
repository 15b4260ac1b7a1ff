"""Explicit schemas for every table the jobs read or write."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


GUIDE_PAGES = _schema(
    ("page_id", LongType()),
    ("snapshot_date", DateType()),
    ("channel", StringType()),
    ("page_seq", IntegerType()),
    ("fetched_at", TimestampNTZType()),
    ("html", StringType()),
)

RAW_LISTINGS = _schema(
    ("snapshot_date", DateType()),
    ("seq", LongType()),
    ("date", StringType()),
    ("time", StringType()),
    ("sport", StringType()),
    ("teams", StringType()),
    ("comp", StringType()),
    ("channel", StringType()),
    ("loaded_at", TimestampNTZType()),
)

# Raw listing columns produced by extraction (no load time yet).
EXTRACTED_LISTINGS = _schema(*[(f.name, f.dataType) for f in RAW_LISTINGS.fields if f.name != "loaded_at"])

SNAPSHOTS = _schema(
    ("domain", StringType()),
    ("snapshot_date", DateType()),
    ("seq", LongType()),
    ("date", DateType()),
    ("time", StringType()),
    ("sport", StringType()),
    ("channel", StringType()),
    ("comp", StringType()),
    ("ht", StringType()),
    ("at", StringType()),
)

CHANNEL_ALIASES = _schema(("source", StringType()), ("target", StringType()))

COMP_ALIASES = _schema(("domain", StringType()), ("source", StringType()), ("target", StringType()))

TEAM_ALIASES = _schema(("domain", StringType()), ("source", StringType()), ("target", StringType()))

EVENT_CATALOG = _schema(
    ("id_event", StringType()),
    ("comp", StringType()),
    ("date", DateType()),
    ("ht", StringType()),
    ("at", StringType()),
    ("postponed", StringType()),
)

BROADCASTS = _schema(("id_event", StringType()), ("channel", StringType()))

RESPONSES = _schema(
    ("lookup_key", StringType()),
    ("body", StringType()),
    ("fetched_at", TimestampNTZType()),
)

AUDIT_LOG = _schema(("logged", StringType()), ("message", StringType()))

GUIDE_ITEMS = _schema(
    ("page_id", LongType()),
    ("snapshot_date", DateType()),
    ("channel", StringType()),
    ("page_seq", IntegerType()),
    ("pos", IntegerType()),
    ("tag", StringType()),
    ("section_date", StringType()),
    ("cut", BooleanType()),
    ("tokens", ArrayType(StringType())),
)

CATALOG_LOADS = StructType([StructField("load_date", DateType()), *EVENT_CATALOG.fields])

TABLES = {
    "guide_pages": GUIDE_PAGES,
    "raw_listings": RAW_LISTINGS,
    "snapshots": SNAPSHOTS,
    "channel_aliases": CHANNEL_ALIASES,
    "comp_aliases": COMP_ALIASES,
    "team_aliases": TEAM_ALIASES,
    "event_catalog": EVENT_CATALOG,
    "catalog_loads": CATALOG_LOADS,
    "broadcasts": BROADCASTS,
    "responses": RESPONSES,
}

SNAPSHOT_COLUMNS = [f.name for f in SNAPSHOTS.fields]
CHANGE_COLUMNS = SNAPSHOT_COLUMNS + ["run_date", "change"]
OUTCOME_COLUMNS = CHANGE_COLUMNS + ["id_event", "outcome"]
LISTING_KEY = ["domain", "date", "channel", "comp", "ht", "at"]
