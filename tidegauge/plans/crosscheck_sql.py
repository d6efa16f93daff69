"""DuckDB SQL reference queries that the tests use to cross-check the loader steps and the model build.

The queries read the input tables as views of the same names in a UTC session. No job runs them.
"""

from tidegauge.operators.crosscheck_sql import (
    MISSING_INDICATORS,
    DUPLICATE_SIGNAL_DAYS,
    STALE_YIELD_LEGS,
    DOMAIN_COUNTS,
    FORMULA_COUNTS,
    INVARIANT_COUNTS,
    LAYER_SCORES,
    OVERDUE_SIGNALS,
    SIGNALS_AS_OF,
    STACKED_SIGNALS,
)


def _layer_table_sql(
    layer: str, indicators: list[str], with_data_age: bool = False
) -> str:
    pivot_aliases = {"signal": "signal_{}", "as_of_date": "{}_as_of"}
    if with_data_age:
        pivot_aliases["data_age_days"] = "{}_data_age_days"
    columns = [
        f"any_value({column}) FILTER (indicator = '{name}') AS {alias_template.format(name)}"
        for column, alias_template in pivot_aliases.items()
        for name in indicators
    ]
    return f"""
        SELECT scores.asset, scores.signal_date, {", ".join(columns)}, layer_score, layer_coverage, layer_signal
        FROM ({LAYER_SCORES}) AS scores JOIN ({SIGNALS_AS_OF}) AS signals
            ON scores.asset IS NOT DISTINCT FROM signals.asset AND scores.layer = signals.layer
                AND scores.signal_date = signals.signal_date
        WHERE scores.layer = '{layer}' GROUP BY ALL
    """


PUBLISHED_SCORES = LAYER_SCORES

MACRO_LAYER = _layer_table_sql(
    "macro",
    "yield_curve fed_balance_sheet dxy vix spx nasdaq_tech_risk move eurozone_m3 usa_m2 china_m2".split(),
)
CRYPTO_LIQUIDITY_LAYER = _layer_table_sql(
    "crypto_liquidity", ["btc_etf_net_flow", "btc_exchange_net_flow"]
)
ONCHAIN_LAYER = _layer_table_sql(
    "onchain",
    ["btc_nupl", "btc_mvrv_zscore", "btc_sopr", "btc_rhodl_ratio"],
    with_data_age=True,
)

PUBLISHING_DECISIONS = f"""
    WITH members AS MATERIALIZED (SELECT DISTINCT asset, layer, indicator FROM ({STACKED_SIGNALS})),
    layer_of AS (SELECT DISTINCT indicator, layer FROM members),
    built AS MATERIALIZED ({LAYER_SCORES}),
    findings(asset, layer, check_name, n, days) AS (
        SELECT asset, layer, NULL, 0, 0 FROM members
        UNION ALL SELECT asset, layer, 'check_model_invariants',
            ((layer_signal IS NULL) <> (layer_coverage < 0.70))::INT + (abs(layer_score) > 1 IS TRUE)::INT, 1 FROM built
        UNION ALL SELECT asset, layer, 'check_stack_grain', 1, 0 FROM ({DUPLICATE_SIGNAL_DAYS}) JOIN layer_of USING (indicator)
        UNION ALL SELECT asset, 'macro', 'check_warmup', 1, 0 FROM ({OVERDUE_SIGNALS})
        UNION ALL SELECT asset, 'macro', 'check_trailing_imputation', 1, 0 FROM ({STALE_YIELD_LEGS})
        UNION ALL SELECT asset, layer, 'check_layer_complete', 1, 0 FROM ({MISSING_INDICATORS})
        UNION ALL SELECT asset, CASE rule_name WHEN 'spread_needs_both_legs' THEN 'macro'
            WHEN 'session_flow_nonzero' THEN 'crypto_liquidity' ELSE 'onchain' END, 'check_model_invariants',
            rows_failed, 0 FROM ({INVARIANT_COUNTS}) WHERE rule_name NOT IN ('signal_needs_coverage', 'score_in_range')
        UNION ALL SELECT asset, layer, 'check_indicator_formulas', rows_failed, 0
            FROM ({FORMULA_COUNTS}) JOIN layer_of USING (indicator)
        UNION ALL SELECT asset, layer, 'check_output_domains', rows_failed, 0
            FROM ({DOMAIN_COUNTS}) JOIN layer_of USING (indicator)
    )
    SELECT asset, layer, if(sum(n) > 0, 'held', 'published') AS status, sum(n)::BIGINT AS n_violations,
        string_agg(DISTINCT check_name, ',' ORDER BY check_name) FILTER (n > 0) AS failed_checks,
        sum(days)::BIGINT AS days_built, if(sum(n) > 0, 0, sum(days))::BIGINT AS days_published
    FROM findings GROUP BY asset, layer
"""

REPAIRED_OBSERVATIONS = """
    WITH terms AS (SELECT field_name || '=' || term FROM vocabulary),
    valid AS (
        SELECT DISTINCT * REPLACE (nullif(asset, '') AS asset, nullif(timeframe, '') AS timeframe) FROM market_metrics
        WHERE 'source=' || source IN (FROM terms) AND 'market_type=' || market_type IN (FROM terms)
            AND 'metric_family=' || metric_family IN (FROM terms) AND 'unit=' || unit IN (FROM terms)
            AND (coalesce(timeframe, '') = '' OR 'timeframe=' || timeframe IN (FROM terms))
            AND metric <> '' AND metric = lower(metric) AND isfinite(value) AND event_time IS NOT NULL
    ),
    run_starts AS (
        SELECT *, row_number() OVER versions AS place FROM valid
        WINDOW versions AS (
            PARTITION BY source, metric, asset, timeframe, event_time
            ORDER BY ingested_at, value, market_type, metric_family, unit, payload NULLS FIRST
        )
        QUALIFY (value, market_type, metric_family, unit)
            IS DISTINCT FROM lag((value, market_type, metric_family, unit)) OVER versions
    )
    SELECT * EXCLUDE (place) FROM run_starts
    QUALIFY place = max(place) OVER (PARTITION BY source, metric, asset, timeframe, event_time)
"""

_VALIDATED = r"""
    WITH terms AS (SELECT field_name || '=' || term FROM vocabulary)
    SELECT *, fetched_at::DATE AS run_date,
        try_cast(regexp_extract(obs_date, '^(\d{4}-\d\d-\d\d)(T|$)', 1) AS DATE)::TIMESTAMPTZ AS event_time,
        CASE
            WHEN ('source=' || source_name IN (FROM terms)) IS NOT TRUE THEN 'source'
            WHEN ('market_type=' || market_type IN (FROM terms)) IS NOT TRUE THEN 'market_type'
            WHEN ('metric_family=' || metric_family_code IN (FROM terms)) IS NOT TRUE THEN 'metric_family'
            WHEN ('unit=' || unit IN (FROM terms)) IS NOT TRUE THEN 'unit'
            WHEN timeframe_name <> '' AND 'timeframe=' || timeframe_name NOT IN (FROM terms) THEN 'timeframe'
            WHEN (metric_code <> '' AND metric_code = lower(metric_code)) IS NOT TRUE THEN 'metric'
            WHEN isfinite(obs_value) IS NOT TRUE THEN 'value'
            WHEN event_time IS NULL THEN 'event_time'
        END AS failed_field
    FROM loader_payloads
"""

INVALID_PAYLOADS = f"SELECT payload_id, series, failed_field FROM ({_VALIDATED}) WHERE failed_field IS NOT NULL"

LOAD_VALIDATION_SUMMARY = f"""
    SELECT series, run_date, count(*) AS n_rows, count(failed_field) AS n_invalid,
        min(payload_id) FILTER (failed_field IS NOT NULL) AS first_bad_id,
        first(failed_field ORDER BY payload_id) FILTER (failed_field IS NOT NULL) AS failed_field,
        if(n_invalid = 0, n_rows, 0) AS rows_kept
    FROM ({_VALIDATED}) GROUP BY series, run_date
"""

MERGE_CHANGE_SET = f"""
    WITH valid AS (
        SELECT * FROM ({_VALIDATED}) QUALIFY count(failed_field) OVER (PARTITION BY series, run_date) = 0
    ),
    batch AS (
        SELECT source_name AS source, metric_code AS metric, nullif(asset_code, '') AS asset,
            nullif(timeframe_name, '') AS timeframe, event_time, obs_value AS new_value,
            unit, market_type, metric_family_code
        FROM valid
        QUALIFY row_number() OVER (
            PARTITION BY source, metric, asset, timeframe, event_time ORDER BY fetched_at DESC, payload_id DESC
        ) = 1
    )
    SELECT batch.source, batch.metric, batch.asset, batch.timeframe, batch.event_time, new_value,
        count(stored.source) AS matched_rows,
        count(*) FILTER (value <> new_value OR stored.unit <> batch.unit OR stored.market_type <> batch.market_type
            OR metric_family <> metric_family_code) AS changed_rows,
        CASE WHEN matched_rows = 0 THEN 'insert' WHEN changed_rows > 0 THEN 'update' ELSE 'unchanged' END AS action
    FROM batch LEFT JOIN market_metrics AS stored
        ON stored.source = batch.source AND stored.metric = batch.metric AND stored.event_time = batch.event_time
            AND nullif(stored.asset, '') IS NOT DISTINCT FROM batch.asset
            AND nullif(stored.timeframe, '') IS NOT DISTINCT FROM batch.timeframe
    GROUP BY batch.source, batch.metric, batch.asset, batch.timeframe, batch.event_time, new_value
"""
