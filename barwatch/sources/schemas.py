"""Declared schemas of every table the jobs read or write."""

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _fields(*pairs):
    return StructType([StructField(name, dtype, True) for name, dtype in pairs])


UNIVERSE_SNAPSHOTS = _fields(
    ("symbol", StringType()),
    ("name", StringType()),
    ("sector", StringType()),
    ("subSector", StringType()),
    ("headQuarter", StringType()),
    ("dateFirstAdded", StringType()),
    ("cik", StringType()),
    ("founded", StringType()),
    ("ingestion_date", StringType()),
)

VENDOR_UNIVERSE_COLUMNS = [f.name for f in UNIVERSE_SNAPSHOTS.fields if f.name != "ingestion_date"]

BAR_VALUE_COLUMNS = ["open", "high", "low", "close", "adj_close", "volume"]

PRICE_BARS = _fields(
    ("symbol", StringType()),
    ("date", DateType()),
    ("open", DoubleType()),
    ("high", DoubleType()),
    ("low", DoubleType()),
    ("close", DoubleType()),
    ("adj_close", DoubleType()),
    ("volume", LongType()),
    ("ingestion_date", StringType()),
)

SILVER_PRICE_COLUMNS = ["symbol", "date"] + BAR_VALUE_COLUMNS

PRICE_PAYLOADS = _fields(
    ("symbol", StringType()),
    ("ingestion_date", StringType()),
    ("run_started_at", TimestampType()),
    ("requested_at", TimestampType()),
    ("status", IntegerType()),
    ("body", StringType()),
)

NEWS_ARTICLES = _fields(
    ("fetch_id", LongType()),
    ("symbol", StringType()),
    ("fetched_at", TimestampType()),
    ("pos", IntegerType()),
    ("title", StringType()),
    ("text", StringType()),
    ("url", StringType()),
    ("publishedDate", StringType()),
    ("published_at", StringType()),
    ("site", StringType()),
    ("source", StringType()),
    ("image", StringType()),
)

ARTICLE_CONTENT_COLUMNS = [
    "title", "text", "url", "publishedDate", "published_at", "site", "source",
]

SENTIMENT_LEXICON = _fields(
    ("phrase", StringType()),
    ("polarity", IntegerType()),
)

SILVER_UNIVERSE = _fields(
    ("symbol", StringType()),
    ("company_name", StringType()),
    ("sector", StringType()),
    ("sub_sector", StringType()),
    ("is_active", BooleanType()),
)

SIGNAL_COLUMNS = [
    "symbol", "run_date", "close_d1", "open_d1", "high_d1", "low_d1", "volume_d1",
    "close_d2", "volume_d2", "sma_50", "sma_200", "close_60d_mean", "close_60d_std",
    "vol_60d_median", "high_252d_max", "low_252d_min", "ret_1d", "z_ret_1d", "rvol_60",
    "is_52w_high", "is_52w_low", "above_200_prev", "above_200_curr",
    "flag_200d_cross_up", "flag_200d_cross_down", "flag_large_move", "flag_high_rvol",
    "flag_52w_high", "flag_52w_low", "event_flag_count", "interestingness_score",
]

RANKED_SIGNAL_COLUMNS = SIGNAL_COLUMNS + ["rank"]

SIGNALS = _fields(
    ("symbol", StringType()),
    ("run_date", DateType()),
    ("close_d1", DoubleType()),
    ("open_d1", DoubleType()),
    ("high_d1", DoubleType()),
    ("low_d1", DoubleType()),
    ("volume_d1", LongType()),
    ("close_d2", DoubleType()),
    ("volume_d2", LongType()),
    ("sma_50", DoubleType()),
    ("sma_200", DoubleType()),
    ("close_60d_mean", DoubleType()),
    ("close_60d_std", DoubleType()),
    ("vol_60d_median", DoubleType()),
    ("high_252d_max", DoubleType()),
    ("low_252d_min", DoubleType()),
    ("ret_1d", DoubleType()),
    ("z_ret_1d", DoubleType()),
    ("rvol_60", DoubleType()),
    ("is_52w_high", BooleanType()),
    ("is_52w_low", BooleanType()),
    ("above_200_prev", BooleanType()),
    ("above_200_curr", BooleanType()),
    ("flag_200d_cross_up", BooleanType()),
    ("flag_200d_cross_down", BooleanType()),
    ("flag_large_move", BooleanType()),
    ("flag_high_rvol", BooleanType()),
    ("flag_52w_high", BooleanType()),
    ("flag_52w_low", BooleanType()),
    ("event_flag_count", LongType()),
    ("interestingness_score", DoubleType()),
)

DISPLAY_COLUMNS = [
    "rank", "symbol", "run_date", "ret_1d", "z_ret_1d", "rvol_60", "is_52w_high",
    "is_52w_low", "flag_200d_cross_up", "flag_200d_cross_down", "event_flag_count",
    "interestingness_score",
]

BRONZE_UNIVERSE = StructType(
    [f for f in UNIVERSE_SNAPSHOTS.fields if f.name != "ingestion_date"]
    + [StructField("ingestion_date", DateType(), True)]
)

BRONZE_PRICES = StructType(
    [f for f in PRICE_BARS.fields if f.name != "ingestion_date"]
    + [StructField("ingestion_date", DateType(), True)]
)
