"""Explicit schemas for the input tables and the published layer tables. Jobs never infer a schema."""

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
    TimestampType,
)

# The observation table: each row is one metric value from one source. A null asset denotes the global market.
MARKET_METRICS = StructType(
    [
        StructField("source", StringType()),
        StructField("market_type", StringType()),
        StructField("asset", StringType()),
        StructField("metric", StringType()),
        StructField("metric_family", StringType()),
        StructField("value", DoubleType()),
        StructField("unit", StringType()),
        StructField("timeframe", StringType()),
        StructField("event_time", TimestampType()),
        StructField("ingested_at", TimestampType()),
        StructField("payload", StringType()),
    ]
)

# The upsert key that matches incoming rows to stored observations.
WRITE_KEY = ["source", "metric", "asset", "timeframe", "event_time"]

# Metadata columns that a merge's change set adds to inserted and updated rows.
CHANGE_FIELDS = [
    StructField("action", StringType()),
    StructField(
        "revised_assets", ArrayType(StructType([StructField("asset", StringType())]))
    ),
    StructField("replaced_at", TimestampType()),
]

# Version history of each observation (SCD Type 2). The latest version is open-ended.
OBSERVATION_HISTORY = StructType(
    [
        *[MARKET_METRICS[name] for name in WRITE_KEY],
        StructField("version", IntegerType()),
        *[
            MARKET_METRICS[name]
            for name in ("value", "market_type", "metric_family", "unit")
        ],
        StructField("valid_from", TimestampType()),
        StructField("valid_to", TimestampType()),
    ]
)

# The series to load. A null label falls back to the provider's default.
SERIES_CATALOG = StructType(
    [
        StructField("series", StringType()),
        StructField("provider", StringType()),
        StructField("remote_key", StringType()),
        StructField("value_field", StringType()),
        StructField("source_name", StringType()),
        StructField("market_type", StringType()),
        StructField("asset_code", StringType()),
        StructField("metric_code", StringType()),
        StructField("metric_family_code", StringType()),
        StructField("unit", StringType()),
        StructField("frequency", StringType()),
        StructField("timeframe_name", StringType()),
        StructField("start_date", DateType()),
        StructField("end_date", DateType()),
        StructField("backfill_start_date", DateType()),
    ]
)

PROVIDER_DEFAULTS = StructType(
    [
        StructField("provider", StringType()),
        StructField("source_name", StringType()),
        StructField("market_type", StringType()),
        StructField("timeframe_name", StringType()),
        StructField("value_field", StringType()),
    ]
)

# Raw response bodies: JSON, CSV or HTML, depending on the series' provider.
PROVIDER_RESPONSES = StructType(
    [
        StructField("response_id", LongType()),
        StructField("series", StringType()),
        StructField("url", StringType()),
        StructField("fetched_at", TimestampType()),
        StructField("body", StringType()),
    ]
)

PRICE_BARS = StructType(
    [
        StructField("bar_id", LongType()),
        StructField("ticker", StringType()),
        StructField("bar_date", DateType()),
        StructField("open_px", DoubleType()),
        StructField("high_px", DoubleType()),
        StructField("low_px", DoubleType()),
        StructField("close_px", DoubleType()),
        StructField("adj_close_px", DoubleType()),
        StructField("volume", DoubleType()),
        StructField("fetched_at", TimestampType()),
    ]
)

# Observations that external loaders have already decoded and labelled, but not validated.
LOADER_PAYLOADS = StructType(
    [
        StructField("payload_id", LongType()),
        StructField("series", StringType()),
        StructField("source_name", StringType()),
        StructField("market_type", StringType()),
        StructField("asset_code", StringType()),
        StructField("metric_code", StringType()),
        StructField("metric_family_code", StringType()),
        StructField("unit", StringType()),
        StructField("timeframe_name", StringType()),
        StructField("obs_date", StringType()),
        StructField("obs_value", DoubleType()),
        StructField("raw_observation", StringType()),
        StructField("fetched_at", TimestampType()),
    ]
)

# Raw lines of JSON files staged for bulk loading.
METRIC_LINES = StructType(
    [
        StructField("line_id", LongType()),
        StructField("file_name", StringType()),
        StructField("line_text", StringType()),
    ]
)

# Expected indicator outputs on reference dates, provided by analysts.
REFERENCE_POINTS = StructType(
    [
        StructField("point_id", LongType()),
        StructField("asset", StringType()),
        StructField("indicator_name", StringType()),
        StructField("event_date", DateType()),
        StructField("description", StringType()),
        StructField("expected_signal", StringType()),
        StructField("expected_normalized_value", DoubleType()),
    ]
)

# The allowed values for each label column.
VOCABULARY = StructType(
    [StructField("field_name", StringType()), StructField("term", StringType())]
)

# Label columns checked against the vocabulary, in validation order.
CONTROLLED_LABELS = ["source", "market_type", "metric_family", "unit", "timeframe"]

THRESHOLD = StructType(
    [
        StructField("min_inclusive", DoubleType()),
        StructField("max_exclusive", DoubleType()),
        StructField("normalized_value", DoubleType()),
        StructField("message", StringType()),
    ]
)

# Analyst-maintained threshold rules, stored as data, that supplement the built-in indicators.
INDICATOR_RULES = StructType(
    [
        StructField("rule_name", StringType()),
        StructField("layer", StringType()),
        StructField("metric", StringType()),
        StructField("weight", DecimalType(8, 4)),
        StructField("max_age_days", IntegerType()),
        StructField("thresholds", ArrayType(THRESHOLD)),
    ]
)

# Named, inclusive date ranges for audits. A null end date means the range is open-ended.
MARKET_PERIODS = StructType(
    [
        StructField("period_name", StringType()),
        StructField("start_date", DateType()),
        StructField("end_date", DateType()),
    ]
)

# The published layer tables. Columns are declared explicitly rather than derived from the rules, so that a
# rule change that would break the schema contract with consumers fails the build.
LAYER_SCORE_FIELDS = [
    StructField("layer_score", DecimalType(38, 9)),
    StructField("layer_coverage", DecimalType(38, 9)),
    StructField("layer_signal", StringType()),
]

MACRO_LAYER = StructType(
    [
        StructField("asset", StringType()),
        StructField("signal_date", DateType()),
        StructField("signal_yield_curve", StringType()),
        StructField("signal_fed_balance_sheet", StringType()),
        StructField("signal_dxy", StringType()),
        StructField("signal_vix", StringType()),
        StructField("signal_spx", StringType()),
        StructField("signal_nasdaq_tech_risk", StringType()),
        StructField("signal_move", StringType()),
        StructField("signal_eurozone_m3", StringType()),
        StructField("signal_usa_m2", StringType()),
        StructField("signal_china_m2", StringType()),
        StructField("yield_curve_as_of", DateType()),
        StructField("fed_balance_sheet_as_of", DateType()),
        StructField("dxy_as_of", DateType()),
        StructField("vix_as_of", DateType()),
        StructField("spx_as_of", DateType()),
        StructField("nasdaq_tech_risk_as_of", DateType()),
        StructField("move_as_of", DateType()),
        StructField("eurozone_m3_as_of", DateType()),
        StructField("usa_m2_as_of", DateType()),
        StructField("china_m2_as_of", DateType()),
        *LAYER_SCORE_FIELDS,
    ]
)

CRYPTO_LIQUIDITY_LAYER = StructType(
    [
        StructField("asset", StringType()),
        StructField("signal_date", DateType()),
        StructField("signal_btc_etf_net_flow", StringType()),
        StructField("signal_btc_exchange_net_flow", StringType()),
        StructField("btc_etf_net_flow_as_of", DateType()),
        StructField("btc_exchange_net_flow_as_of", DateType()),
        *LAYER_SCORE_FIELDS,
    ]
)

ONCHAIN_LAYER = StructType(
    [
        StructField("asset", StringType()),
        StructField("signal_date", DateType()),
        StructField("signal_btc_nupl", StringType()),
        StructField("signal_btc_mvrv_zscore", StringType()),
        StructField("signal_btc_sopr", StringType()),
        StructField("signal_btc_rhodl_ratio", StringType()),
        StructField("btc_nupl_as_of", DateType()),
        StructField("btc_mvrv_zscore_as_of", DateType()),
        StructField("btc_sopr_as_of", DateType()),
        StructField("btc_rhodl_ratio_as_of", DateType()),
        StructField("btc_nupl_data_age_days", LongType()),
        StructField("btc_mvrv_zscore_data_age_days", LongType()),
        StructField("btc_sopr_data_age_days", LongType()),
        StructField("btc_rhodl_ratio_data_age_days", LongType()),
        *LAYER_SCORE_FIELDS,
    ]
)

LAYER_TABLES = {
    "macro": MACRO_LAYER,
    "crypto_liquidity": CRYPTO_LIQUIDITY_LAYER,
    "onchain": ONCHAIN_LAYER,
}

# Output table of the exchange-flow streaming job.
EXCHANGE_FLOW_SIGNAL = StructType(
    [
        StructField("asset", StringType()),
        StructField("event_time", TimestampType()),
        StructField("net_flow_btc", DoubleType()),
        StructField("is_streak_signal", BooleanType()),
        StructField("normalized_value", DoubleType()),
        StructField("signal", StringType()),
    ]
)
