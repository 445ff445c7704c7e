"""Declared schemas of the input tables and a reader for a table folder.

Every table is one Parquet dataset named ``<folder>/<table>.parquet``.
Declaring the schema keeps types stable whatever the files hold and spares a
footer scan on very wide folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

INSTRUMENTS = T.StructType(
    [
        T.StructField("series_id", T.LongType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("exchange", T.StringType()),
        T.StructField("currency", T.StringType()),
        T.StructField("sector", T.StringType()),
        T.StructField("vol_code", T.StringType()),
        T.StructField("listed_on", T.DateType()),
        T.StructField("base_price", T.DoubleType()),
    ]
)

NEWS_ARTICLES = T.StructType(
    [
        T.StructField("record_id", T.StringType()),
        T.StructField("gkg_date", T.LongType()),
        T.StructField("series_id", T.LongType()),
        T.StructField("source_name", T.StringType()),
        T.StructField("document_url", T.StringType()),
        T.StructField("themes", T.StringType()),
        T.StructField("v2tone", T.StringType()),
        T.StructField("archive_file", T.StringType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

NEWS_ARCHIVES = T.StructType(
    [
        T.StructField("archive_name", T.StringType()),
        T.StructField("published_at", T.TimestampType()),
        T.StructField("byte_size", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)

PRICE_BARS = T.StructType(
    [
        T.StructField("series_id", T.LongType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("bar_date", T.DateType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.LongType()),
        T.StructField("vendor", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

VOL_OBSERVATIONS = T.StructType(
    [
        T.StructField("series_id", T.LongType()),
        T.StructField("vol_code", T.StringType()),
        T.StructField("obs_date", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("realtime_start", T.DateType()),
    ]
)

_QUOTE = T.StructType(
    [T.StructField("close", T.ArrayType(T.DoubleType())), T.StructField("volume", T.ArrayType(T.LongType()))]
)
_RESULT = T.StructType(
    [
        T.StructField(
            "meta",
            T.StructType(
                [
                    T.StructField("symbol", T.StringType()),
                    T.StructField("currency", T.StringType()),
                    T.StructField("regularMarketTime", T.LongType()),
                ]
            ),
        ),
        T.StructField("timestamp", T.ArrayType(T.LongType())),
        T.StructField("indicators", T.StructType([T.StructField("quote", T.ArrayType(_QUOTE))])),
    ]
)
CHART_PAYLOAD = T.StructType(
    [
        T.StructField(
            "chart",
            T.StructType(
                [
                    T.StructField("result", T.ArrayType(_RESULT)),
                    T.StructField(
                        "error",
                        T.StructType(
                            [T.StructField("code", T.StringType()), T.StructField("description", T.StringType())]
                        ),
                    ),
                ]
            ),
        )
    ]
)
CHART_PAYLOADS = T.StructType(
    [
        T.StructField("series_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("payload", CHART_PAYLOAD),
    ]
)

LIVE_SOURCES = T.StructType(
    [
        T.StructField("gdelt", T.StructType([T.StructField("sentiment", T.DoubleType())])),
        T.StructField(
            "market",
            T.StructType([T.StructField("return", T.DoubleType()), T.StructField("close", T.DoubleType())]),
        ),
        T.StructField("vix", T.StructType([T.StructField("value", T.DoubleType())])),
    ]
)
LIVE_SNAPSHOTS = T.StructType(
    [
        T.StructField("series_id", T.LongType()),
        T.StructField("tick_ts", T.TimestampType()),
        T.StructField("tick_date", T.DateType()),
        T.StructField("sources", LIVE_SOURCES),
        T.StructField("written_at", T.TimestampType()),
    ]
)

METRIC_WRITES = T.StructType(
    [
        T.StructField("write_id", T.LongType()),
        T.StructField("series_id", T.LongType()),
        T.StructField("date", T.StringType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("writer", T.StringType()),
        T.StructField("metric_id", T.StringType()),
        T.StructField("sentiment", T.StringType()),
        T.StructField("market_return", T.StringType()),
        T.StructField("vix", T.StringType()),
        T.StructField("anomaly_score", T.StringType()),
        T.StructField("is_anomaly", T.StringType()),
        T.StructField("risk_level", T.StringType()),
        T.StructField("divergence_type", T.StringType()),
        T.StructField("divergence_magnitude", T.StringType()),
        T.StructField("data_source", T.StringType()),
        T.StructField("written_at", T.TimestampType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "instruments": INSTRUMENTS,
    "news_articles": NEWS_ARTICLES,
    "news_archives": NEWS_ARCHIVES,
    "price_bars": PRICE_BARS,
    "vol_observations": VOL_OBSERVATIONS,
    "chart_payloads": CHART_PAYLOADS,
    "live_snapshots": LIVE_SNAPSHOTS,
    "metric_writes": METRIC_WRITES,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read input table ``name`` from ``folder`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))
