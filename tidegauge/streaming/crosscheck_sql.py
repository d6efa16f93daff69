"""DuckDB reference queries for the expected final output of the signal streams. Used only by tests."""

from tidegauge.operators.crosscheck_sql import BTC_EXCHANGE_NET_FLOW, LAYER_SCORES

SERIES_STATUS = """
    SELECT asset, metric, count(*) AS n_rows, max(ingested_at) AS last_loaded_at, max(event_time) AS newest_time,
        first(reading ORDER BY event_time DESC NULLS LAST, ingested_at DESC, reading DESC NULLS LAST) AS newest_value
    FROM (SELECT *, CASE WHEN isfinite(value) AND event_time IS NOT NULL THEN value END AS reading FROM market_metrics)
    WHERE metric IS NOT NULL GROUP BY asset, metric
"""

EXCHANGE_FLOW_SIGNAL = f"""
    SELECT asset, event_time, net_flow_btc, is_streak_signal, normalized_value, signal FROM ({BTC_EXCHANGE_NET_FLOW})
"""

ONCHAIN_SCORES = (
    f"SELECT * EXCLUDE (layer) FROM ({LAYER_SCORES}) WHERE layer = 'onchain'"
)
