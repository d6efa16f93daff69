"""DuckDB SQL reference implementations of the operators, used by the tests to cross-check results.

These queries use straightforward techniques (whole-series windows, date spines and as-of joins) and duplicate
the constants, so that they stay independent of the job implementations. They read the input tables as views
of the same names in a UTC session. No job runs them.
"""

from tidegauge.rules import RULES

# Series

CURRENT_VALUES = """
    SELECT * REPLACE (CASE WHEN isfinite(value) THEN value END AS value)
    FROM market_metrics AS stored
    WHERE metric IS NOT NULL AND event_time IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY asset, metric, event_time
        ORDER BY ingested_at DESC, CASE WHEN isfinite(stored.value) THEN stored.value END DESC NULLS LAST,
            source DESC, market_type DESC, metric_family DESC, unit DESC, timeframe DESC NULLS LAST
    ) = 1
"""

STAGED_SERIES = f"SELECT * EXCLUDE (ingested_at, payload) FROM ({CURRENT_VALUES})"

LATEST_OBSERVATION = f"""
    SELECT asset, metric, event_time, value, ingested_at
    FROM ({CURRENT_VALUES})
    WHERE value IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY asset, metric ORDER BY event_time DESC) = 1
"""

TREND_SCREEN = f"""
    SELECT asset, metric, event_time, value,
        last_value(value IGNORE NULLS) OVER series AS filled_value,
        value - lag(value) OVER series AS delta,
        value / nullif(lag(value) OVER series, 0) - 1 AS pct_change,
        CASE WHEN count(value) OVER frame = 200 THEN avg(value) OVER frame END AS ma200,
        value / nullif(ma200, 0) - 1 AS distance
    FROM ({CURRENT_VALUES})
    WINDOW series AS (PARTITION BY asset, metric ORDER BY event_time),
        frame AS (PARTITION BY asset, metric ORDER BY event_time ROWS 199 PRECEDING)
"""

ROLLING_ZSCORE = f"""
    SELECT asset, metric, event_time,
        CASE WHEN count(value) OVER frame = 750 AND min(value) OVER frame < max(value) OVER frame
            THEN greatest(-3, least(3, (value - avg(value) OVER frame) / stddev_samp(value) OVER frame))
        END AS zscore,
        count(value) OVER series AS n_obs,
        stddev_samp(value) OVER series AS expanding_std
    FROM ({CURRENT_VALUES})
    WINDOW series AS (PARTITION BY asset, metric ORDER BY event_time),
        frame AS (PARTITION BY asset, metric ORDER BY event_time ROWS 749 PRECEDING)
"""

ROLLING_PERCENTILE = f"""
    SELECT asset, metric, event_time, value,
        CASE WHEN count(value) OVER frame = 240
            THEN (241 - rank(ORDER BY value DESC) OVER frame) / 240
        END AS percentile
    FROM ({CURRENT_VALUES})
    WINDOW frame AS (PARTITION BY asset, metric ORDER BY event_time ROWS 239 PRECEDING)
"""

POINT_IN_TIME_MONTHLY = """
    WITH versions AS (
        SELECT * FROM market_metrics
        WHERE timeframe = '1mo' AND metric IS NOT NULL AND event_time IS NOT NULL AND isfinite(value)
    ),
    days AS (
        SELECT asset, metric,
            unnest(generate_series(min(ingested_at)::DATE, DATE '2026-02-18', INTERVAL 1 DAY))::DATE AS as_of_date
        FROM versions GROUP BY asset, metric
    ),
    dated AS (SELECT *, event_time::DATE AS dated_on, ingested_at::DATE AS ingested_on FROM versions),
    picked AS (
        SELECT days.*, max(event_time) AS dated_time,
            max({'t': event_time, 'i': ingested_at, 'v': value}) FILTER (ingested_on <= as_of_date) AS known
        FROM days LEFT JOIN dated
            ON days.asset IS NOT DISTINCT FROM dated.asset AND days.metric = dated.metric AND dated_on <= as_of_date
        GROUP BY ALL
    )
    SELECT asset, metric, as_of_date, dated_time, known.t AS known_time, known.v AS known_value,
        dated_time IS DISTINCT FROM known.t AS look_ahead
    FROM picked
"""

FUND_FLOW_BREAKDOWN = """
    WITH reports AS (
        SELECT asset, event_time, CASE WHEN json_valid(payload) THEN json_extract(payload, '$.etfs') END AS funds
        FROM market_metrics
        WHERE metric = 'btc_etf_net_flow' AND event_time IS NOT NULL AND json_type(funds) = 'OBJECT'
        QUALIFY row_number() OVER (PARTITION BY asset, event_time ORDER BY ingested_at DESC, payload DESC) = 1
    ),
    flows AS (
        SELECT asset, event_time, entry.key AS fund, entry.value::DOUBLE AS flow_musd
        FROM reports, json_each(funds) AS entry
        WHERE entry.type IN ('DOUBLE', 'BIGINT', 'UBIGINT')
    )
    SELECT *, sum(flow_musd) OVER (PARTITION BY asset, fund ORDER BY event_time) AS cumulative_musd,
        (rank() OVER (PARTITION BY asset, event_time ORDER BY flow_musd DESC))::INT AS flow_rank
    FROM flows
"""

# Indicators


def _pivot_metrics_sql(**metric_by_column: str) -> str:
    columns = [
        f"max(value) FILTER (metric = '{metric}') AS {name}"
        for name, metric in metric_by_column.items()
    ]
    return f"""
        SELECT asset, event_time, {", ".join(columns)}
        FROM ({CURRENT_VALUES}) WHERE metric IN {list(metric_by_column.values())} GROUP BY asset, event_time
    """


def _band_score_sql(measure: str, edges: list[float], scores: list[float]) -> str:
    when_clauses = [
        f"WHEN {measure} >= '{edge}'::DOUBLE THEN {score}"
        for edge, score in zip(edges, scores[1:])
    ]
    return f"(CASE {' '.join(reversed(when_clauses))} WHEN {measure} IS NOT NULL THEN {scores[0]} END)::DOUBLE"


def _indicator_sql(name: str, measures_sql: str, score_expr: str) -> str:
    label_columns = (
        "['BEARISH', 'NEUTRAL', 'BULLISH'][sign(normalized_value) + 2] AS signal"
    )
    if RULES[name].messages:
        when_clauses = " ".join(
            f"WHEN {value} THEN $${text}$$"
            for value, text in RULES[name].messages.items()
        )
        label_columns += ", ['negative', 'neutral', 'positive'][sign(normalized_value) + 2] AS btc_bias"
        label_columns += f", CASE normalized_value {when_clauses} END AS message"
    return f"SELECT *, {label_columns} FROM (SELECT *, {score_expr} AS normalized_value FROM ({measures_sql}))"


def _trend_sql(metric: str, window_size: int) -> str:
    return f"""
        SELECT *, avg(value) OVER frame AS ma{window_size},
            CASE WHEN count(value) OVER frame = {window_size} THEN value / nullif(ma{window_size}, 0) - 1 END AS distance
        FROM ({_pivot_metrics_sql(value=metric)})
        WINDOW frame AS (PARTITION BY asset ORDER BY event_time ROWS {window_size - 1} PRECEDING)
    """


def _volatility_sql(metric: str, ma_window: int, zscore_window: int) -> str:
    return f"""
        SELECT asset, event_time, value, mean AS {metric}_ma{ma_window},
            CASE WHEN count(mean) OVER frame = {zscore_window} AND min(mean) OVER frame < max(mean) OVER frame
                THEN greatest(-3, least(3, (mean - avg(mean) OVER frame) / stddev_samp(mean) OVER frame))
            END AS zscore
        FROM (
            SELECT *,
                CASE WHEN count(value) OVER recent = {ma_window} THEN list_avg(list(value) OVER recent) END AS mean
            FROM ({_pivot_metrics_sql(value=metric)})
            WINDOW recent AS (PARTITION BY asset ORDER BY event_time ROWS {ma_window - 1} PRECEDING)
        )
        WINDOW frame AS (PARTITION BY asset ORDER BY event_time ROWS {zscore_window - 1} PRECEDING)
    """


def _money_growth_sql(metric: str, column: str, months: int) -> str:
    return f"""
        SELECT asset, event_time, value, growth AS {column},
            CASE WHEN list_count(recent) = {months} THEN len([x FOR x IN recent IF x <= growth]) / {months}
            END AS yoy_percentile
        FROM (
            SELECT *, list(growth) OVER (PARTITION BY asset ORDER BY event_time ROWS {months - 1} PRECEDING) AS recent
            FROM (
                SELECT *, CASE WHEN date_diff('month', (lag(event_time, 12) OVER series)::DATE, event_time::DATE) = 12
                    THEN value / nullif(lag(value, 12) OVER series, 0) - 1 END AS growth
                FROM ({_pivot_metrics_sql(value=metric)})
                WINDOW series AS (PARTITION BY asset ORDER BY event_time)
            )
        )
    """


_ASCENDING_SCORES = [-1, -0.6, 0, 0.6, 1]
_DESCENDING_SCORES = [1, 0.6, 0, -0.6, -1]
_VOLATILITY_SCORE = _band_score_sql("zscore", [-1, -0.5, 0.5, 1], _DESCENDING_SCORES)
_MONEY_SCORE = _band_score_sql(
    "yoy_percentile", [0.1, 0.3, 0.7, 0.9], _ASCENDING_SCORES
)

YIELD_CURVE = _indicator_sql(
    "yield_curve",
    f"""
    SELECT asset, event_time,
        last_value(short IGNORE NULLS) OVER series AS dgs2, last_value(long IGNORE NULLS) OVER series AS dgs10,
        short IS NULL AS is_dgs2_imputed, long IS NULL AS is_dgs10_imputed, dgs10 - dgs2 AS raw_diff
    FROM ({_pivot_metrics_sql(short="yield_2y", long="yield_10y")})
    WINDOW series AS (PARTITION BY asset ORDER BY event_time)
    """,
    _band_score_sql("raw_diff", [-1, -0.25, 0.25, 1], _ASCENDING_SCORES),
)

FED_BALANCE_SHEET = _indicator_sql(
    "fed_balance_sheet",
    f"""
    SELECT asset, event_time, millions * 1e6 AS value,
        millions * 1e6 - lag(millions * 1e6) OVER (PARTITION BY asset ORDER BY event_time) AS delta
    FROM ({_pivot_metrics_sql(millions="fed_liquidity")})
    """,
    _band_score_sql("delta", [-2e10, -5e9, 5e9, 2e10], _ASCENDING_SCORES),
)

DXY = _indicator_sql(
    "dxy",
    _trend_sql("dxy", 50),
    _band_score_sql("distance", [-0.05, -0.01, 0.01, 0.05], _DESCENDING_SCORES),
)
SPX = _indicator_sql(
    "spx",
    _trend_sql("spx", 200),
    _band_score_sql("distance", [-0.10, -0.02, 0.02, 0.10], _ASCENDING_SCORES),
)

NASDAQ_TECH_RISK = _indicator_sql(
    "nasdaq_tech_risk",
    f"""
    SELECT asset, event_time, value AS close,
        value / nullif(lag(value) OVER (PARTITION BY asset ORDER BY event_time), 0) - 1 AS daily_change_pct,
        distance AS distance_to_ma200
    FROM ({_trend_sql("ndx", 200)})
    """,
    _band_score_sql("distance_to_ma200", [-0.10, -0.02, 0.02, 0.10], _ASCENDING_SCORES),
)

VIX = _indicator_sql("vix", _volatility_sql("vix", 20, 750), _VOLATILITY_SCORE)
MOVE = _indicator_sql("move", _volatility_sql("move", 30, 1000), _VOLATILITY_SCORE)
USA_M2 = _indicator_sql(
    "usa_m2", _money_growth_sql("m2_usa", "m2_yoy", 240), _MONEY_SCORE
)
EUROZONE_M3 = _indicator_sql(
    "eurozone_m3", _money_growth_sql("m3_eurozone", "m3_yoy", 180), _MONEY_SCORE
)
CHINA_M2 = _indicator_sql(
    "china_m2", _money_growth_sql("m2_china", "m2_yoy", 120), _MONEY_SCORE
)

BTC_ETF_NET_FLOW = _indicator_sql(
    "btc_etf_net_flow",
    f"""
    SELECT asset, event_time, flow AS net_flow_musd,
        flow >= -100 AND flow < 200 AND count(*) OVER frame = 5
            AND (min(flow) OVER frame > 0 OR max(flow) OVER frame < 0) AS is_streak_signal
    FROM ({_pivot_metrics_sql(flow="btc_etf_net_flow")})
    WHERE flow <> 0
    WINDOW frame AS (PARTITION BY asset ORDER BY event_time ROWS 4 PRECEDING)
    """,
    f"if(is_streak_signal, 0.6 * sign(net_flow_musd), {_band_score_sql('net_flow_musd', [-100, 200], [-1, 0, 1])})",
)

BTC_EXCHANGE_NET_FLOW = _indicator_sql(
    "btc_exchange_net_flow",
    f"""
    SELECT asset, event_time, inflow_btc, outflow_btc, net AS net_flow_btc,
        CASE WHEN net IS NOT NULL THEN
            net >= -5000 AND net < 5000 AND count(net) OVER frame = 3
            AND event_time::DATE - (min(event_time) OVER frame)::DATE = 2
            AND (min(net) OVER frame >= 2000 OR max(net) OVER frame < -2000)
        END AS is_streak_signal
    FROM (
        SELECT *, if(inflow_btc = 0 AND outflow_btc = 0, NULL, outflow_btc - inflow_btc) AS net
        FROM ({_pivot_metrics_sql(inflow_btc="btc_exchange_inflow", outflow_btc="btc_exchange_outflow")})
    )
    WINDOW frame AS (PARTITION BY asset ORDER BY event_time ROWS 2 PRECEDING)
    """,
    f"if(is_streak_signal, sign(net_flow_btc), {_band_score_sql('net_flow_btc', [-5000, -2000, 2000, 5000], _ASCENDING_SCORES)})",
)

BTC_NUPL = _indicator_sql(
    "btc_nupl",
    f"""
    SELECT *, CASE WHEN year(event_time) >= 2012 AND mvrv > 0 THEN 1 - 1 / mvrv END AS nupl
    FROM ({_pivot_metrics_sql(mvrv="btc_mvrv")})
    """,
    _band_score_sql("nupl", [0, 0.3, 0.6, 0.7], _DESCENDING_SCORES),
)

BTC_MVRV_ZSCORE = _indicator_sql(
    "btc_mvrv_zscore",
    f"""
    SELECT *, CASE WHEN mvrv > 0 THEN market_cap / mvrv END AS realized_cap,
        stddev_samp(market_cap) OVER series AS market_cap_std, count(market_cap) OVER series AS n_obs,
        CASE WHEN year(event_time) >= 2012 AND n_obs >= 365
                AND min(market_cap) OVER series < max(market_cap) OVER series
            THEN (market_cap - realized_cap) / market_cap_std
        END AS mvrv_z
    FROM ({_pivot_metrics_sql(market_cap="btc_market_cap", mvrv="btc_mvrv")})
    WINDOW series AS (PARTITION BY asset ORDER BY event_time)
    """,
    _band_score_sql("mvrv_z", [0, 2, 4, 7], _DESCENDING_SCORES),
)

BTC_SOPR = _indicator_sql(
    "btc_sopr",
    f"SELECT asset, event_time, if(ratio > 0, ratio, NULL) AS sopr FROM ({_pivot_metrics_sql(ratio='btc_sopr')})",
    _band_score_sql("sopr", [0.90, 0.98, 1.00, 1.05], [1, 0.6, 0, -0.3, -0.6]),
)

BTC_RHODL_RATIO = _indicator_sql(
    "btc_rhodl_ratio",
    f"SELECT asset, event_time, if(ratio > 0, ratio, NULL) AS rhodl FROM ({_pivot_metrics_sql(ratio='btc_rhodl_ratio')})",
    _band_score_sql("rhodl", [350, 1000, 5000, 22000], _DESCENDING_SCORES),
)

BTC_REALIZED_PRICE = _indicator_sql(
    "btc_realized_price",
    f"""
    SELECT asset, event_time, mvrv, if(is_valid, cap / mvrv / nullif(supply, 0), NULL) AS realized_price,
        if(is_valid, cap / nullif(supply, 0), NULL) AS spot_price, if(is_valid, mvrv - 1, NULL) AS distance
    FROM (
        SELECT *, year(event_time) >= 2012 AND mvrv > 0 AS is_valid
        FROM ({_pivot_metrics_sql(mvrv="btc_mvrv", cap="btc_market_cap", supply="btc_supply")})
    )
    """,
    _band_score_sql("distance", [-0.30, -0.05, 0.05, 0.30], [1, 0.6, 0, 0.6, -0.6]),
)

# Layers

_LAYER_MEMBERS = [
    ("macro", "yield_curve", YIELD_CURVE, 1.3, 3),
    ("macro", "fed_balance_sheet", FED_BALANCE_SHEET, 1.3, 14),
    ("macro", "dxy", DXY, 1.1, 3),
    ("macro", "vix", VIX, 0.9, 3),
    ("macro", "spx", SPX, 1.1, 3),
    ("macro", "nasdaq_tech_risk", NASDAQ_TECH_RISK, 1.1, 3),
    ("macro", "move", MOVE, 1.1, 3),
    ("macro", "eurozone_m3", EUROZONE_M3, 0.9, 60),
    ("macro", "usa_m2", USA_M2, 1.1, 60),
    ("macro", "china_m2", CHINA_M2, 1.1, 60),
    ("crypto_liquidity", "btc_etf_net_flow", BTC_ETF_NET_FLOW, 1.3, 3),
    ("crypto_liquidity", "btc_exchange_net_flow", BTC_EXCHANGE_NET_FLOW, 1.1, 3),
    ("onchain", "btc_nupl", BTC_NUPL, 0.9, 3),
    ("onchain", "btc_mvrv_zscore", BTC_MVRV_ZSCORE, 1.1, 3),
    ("onchain", "btc_sopr", BTC_SOPR, 0.7, 10),
    ("onchain", "btc_rhodl_ratio", BTC_RHODL_RATIO, 1.1, 3),
]

STACKED_SIGNALS = " UNION ALL ".join(f"""
    SELECT asset, '{name}' AS indicator, event_time, '{layer}' AS layer, event_time::DATE AS event_date, signal,
        normalized_value, {max_age_days}::BIGINT AS max_age_days, {weight}::DECIMAL(8, 4) AS weight
    FROM ({query})
    """ for layer, name, query, weight, max_age_days in _LAYER_MEMBERS)


def _active_signals_sql(signals_sql: str) -> str:
    return f"""
        WITH stack AS MATERIALIZED (SELECT *, coalesce('=' || asset, '') AS asset_key FROM ({signals_sql})),
        calendar AS (
            SELECT asset_key, layer, min(event_date) FILTER (signal IS NOT NULL) AS first_day,
                unnest(generate_series(first_day, max(event_date), INTERVAL 1 DAY))::DATE AS signal_date
            FROM stack GROUP BY asset_key, layer
        ),
        grid AS (
            SELECT * FROM calendar
            JOIN (SELECT DISTINCT asset_key, asset, layer, indicator, weight, max_age_days FROM stack)
                USING (asset_key, layer)
        ),
        closes AS (
            SELECT asset_key, indicator, event_date, signal, normalized_value FROM stack
            QUALIFY row_number() OVER (PARTITION BY asset_key, indicator, event_date ORDER BY event_time DESC) = 1
        ),
        carried AS (
            SELECT grid.*, event_date, signal, normalized_value,
                if(event_date >= first_day, signal_date - event_date, NULL) AS age
            FROM grid ASOF LEFT JOIN closes
                ON grid.asset_key = closes.asset_key AND grid.indicator = closes.indicator AND signal_date >= event_date
        )
        SELECT asset, indicator, signal_date, layer, if(age <= max_age_days, event_date, NULL) AS as_of_date,
            if(age <= max_age_days, signal, NULL) AS signal,
            if(age <= max_age_days, normalized_value, NULL) AS normalized_value, age AS data_age_days, weight
        FROM carried
    """


def _decimal_divide_sql(numerator: str, denominator: str) -> str:
    """Build an exact decimal division, rounded half away from zero. DuckDB would otherwise divide as doubles."""
    dividend, divisor = (
        f"(({operand}) * 100000000)::HUGEINT" for operand in (numerator, denominator)
    )
    scaled_quotient = f"sign({dividend}) * ((2000000000 * abs({dividend}) + {divisor}) // nullif(2 * {divisor}, 0))"
    return f"(({scaled_quotient})::DECIMAL(28, 0) * 0.000000001)::DECIMAL(38, 9)"


def _layer_scores_sql(
    signals_sql: str, group_keys: str = "asset, layer, signal_date"
) -> str:
    return f"""
        SELECT {group_keys}, if(coverage >= 0.70, {_decimal_divide_sql("points", "covered")}, NULL) AS layer_score,
            coverage AS layer_coverage,
            CASE WHEN layer_score < -0.3 THEN 'BEARISH' WHEN layer_score < 0.3 THEN 'NEUTRAL'
                WHEN layer_score >= 0.3 THEN 'BULLISH' END AS layer_signal
        FROM (
            SELECT {group_keys}, sum(normalized_value::DECIMAL(9, 4) * weight) AS points,
                sum(if(normalized_value IS NULL, 0, weight)) AS covered,
                {_decimal_divide_sql("covered", "sum(weight)")} AS coverage
            FROM ({signals_sql}) GROUP BY {group_keys}
        )
    """


_ACTIVE_SIGNALS = _active_signals_sql(STACKED_SIGNALS)

SIGNALS_AS_OF = f"SELECT * EXCLUDE (weight) FROM ({_ACTIVE_SIGNALS})"

LAYER_SCORES = _layer_scores_sql(_ACTIVE_SIGNALS)

_POINT_IN_TIME_SIGNALS = f"""
    WITH stack AS MATERIALIZED ({STACKED_SIGNALS}),
    inputs(indicator, metric) AS (
        VALUES {", ".join(str((name, metric)) for name, rule in RULES.items() for metric in rule.inputs.values())}
    ),
    captured AS (
        SELECT asset, indicator, event_time, max(ingested_at)::DATE AS known_date
        FROM market_metrics JOIN inputs USING (metric) GROUP BY ALL
    ),
    usable AS (
        SELECT stack.*, known_date, event_date + unnest(generate_series(0, max_age_days))::INT AS day
        FROM stack JOIN captured ON stack.asset IS NOT DISTINCT FROM captured.asset
            AND stack.indicator = captured.indicator AND stack.event_time = captured.event_time
    ),
    picks AS (
        FROM usable WHERE known_date <= day
        QUALIFY row_number() OVER (PARTITION BY asset, indicator, day ORDER BY event_time DESC) = 1
    ),
    grid AS (SELECT *, min(signal_date) OVER (PARTITION BY asset, layer) AS first_day FROM ({_ACTIVE_SIGNALS}))
    SELECT grid.asset, grid.layer, signal_date, grid.weight,
        if(event_date >= first_day, picks.normalized_value, NULL) AS normalized_value
    FROM grid LEFT JOIN picks ON grid.asset IS NOT DISTINCT FROM picks.asset
        AND grid.indicator = picks.indicator AND signal_date = day
"""

POINT_IN_TIME_LAYER_SCORES = f"""
    SELECT known.asset, known.layer, known.signal_date, known.layer_score AS known_score,
        known.layer_coverage AS known_coverage, known.layer_signal AS known_signal, published.layer_signal,
        known.layer_signal IS DISTINCT FROM published.layer_signal AS look_ahead
    FROM ({_layer_scores_sql(_POINT_IN_TIME_SIGNALS)}) AS known JOIN ({LAYER_SCORES}) AS published
        ON known.asset IS NOT DISTINCT FROM published.asset AND known.layer = published.layer
            AND known.signal_date = published.signal_date
"""

LAYER_CALENDARS = f"""
    WITH in_force AS MATERIALIZED ({_ACTIVE_SIGNALS}),
    rosters AS (
        SELECT asset, layer, count(*) AS n_indicators, sum(weight)::DECIMAL(18, 4) AS layer_weight
        FROM (SELECT DISTINCT asset, layer, indicator, weight FROM in_force) GROUP BY ALL
    )
    SELECT rosters.*, min(signal_date) AS first_day, max(signal_date) AS last_day,
        min(signal_date) FILTER (layer_coverage >= 0.70) AS first_scored_day, last_day - first_day + 1 AS n_days,
        count(*) FILTER (layer_signal = 'BULLISH') AS bullish_days,
        count(*) FILTER (layer_signal = 'NEUTRAL') AS neutral_days,
        count(*) FILTER (layer_signal = 'BEARISH') AS bearish_days
    FROM rosters JOIN ({_layer_scores_sql("FROM in_force")}) AS scores
        ON rosters.asset IS NOT DISTINCT FROM scores.asset AND rosters.layer = scores.layer
    GROUP BY rosters.asset, rosters.layer, n_indicators, layer_weight
"""

LAYER_SCORE_BREAKDOWN = f"""
    SELECT asset, indicator, layer, signal_date, as_of_date, data_age_days, normalized_value, weight,
        (normalized_value::DECIMAL(3, 2) * weight)::DECIMAL(12, 6) AS contribution
    FROM ({_ACTIVE_SIGNALS})
    QUALIFY signal_date = max(signal_date) OVER (PARTITION BY asset, layer)
"""

_LEAVE_ONE_OUT_SIGNALS = """
    SELECT kept.* REPLACE (if(indicator = left_out, NULL, normalized_value) AS normalized_value), left_out
    FROM in_force AS kept JOIN (SELECT DISTINCT asset, layer, indicator AS left_out FROM in_force) AS roster
        ON kept.asset IS NOT DISTINCT FROM roster.asset AND kept.layer = roster.layer
"""

LAYER_LEAVE_ONE_OUT = f"""
    WITH in_force AS MATERIALIZED ({_ACTIVE_SIGNALS})
    SELECT whole.asset, left_out AS indicator, whole.layer, count(whole.layer_signal) AS scored_days,
        count(whole.layer_signal) FILTER (rest.layer_signal IS NULL) AS days_lost,
        count(*) FILTER (whole.layer_signal <> rest.layer_signal) AS days_changed
    FROM ({_layer_scores_sql("FROM in_force")}) AS whole
    JOIN ({_layer_scores_sql(_LEAVE_ONE_OUT_SIGNALS, "asset, layer, signal_date, left_out")}) AS rest
        ON whole.asset IS NOT DISTINCT FROM rest.asset AND whole.layer = rest.layer
            AND whole.signal_date = rest.signal_date
    GROUP BY ALL
"""

LAYER_REGIME_RUNS = f"""
    WITH days AS (
        SELECT *, max(signal_date) OVER (PARTITION BY asset, layer) AS last_day,
            signal_date - (row_number() OVER (PARTITION BY asset, layer, layer_signal ORDER BY signal_date))::INT AS run
        FROM ({LAYER_SCORES})
    )
    SELECT asset, layer, min(signal_date) AS start_date, max(signal_date) AS end_date, layer_signal,
        count(*) AS n_days, min(layer_score) AS min_score, max(layer_score) AS max_score,
        lag(layer_signal) OVER (PARTITION BY asset, layer ORDER BY min(signal_date)) AS previous_signal,
        max(signal_date) = last_day AS is_current
    FROM days WHERE layer_signal IS NOT NULL
    GROUP BY asset, layer, layer_signal, run, last_day
"""

_RULE_SCORED_VALUES = f"""
    SELECT *, thresholds[band + 1].normalized_value AS normalized_value, thresholds[band + 1].message AS message,
        ['BEARISH', 'NEUTRAL', 'BULLISH'][sign(normalized_value) + 2] AS signal,
        ['negative', 'neutral', 'positive'][sign(normalized_value) + 2] AS btc_bias
    FROM (
        SELECT *, list_min(list_transform(thresholds, lambda entry, place: CASE
            WHEN entry IS NOT NULL AND value >= coalesce(entry.min_inclusive, '-inf'::DOUBLE)
                AND value < coalesce(entry.max_exclusive, 'inf'::DOUBLE) THEN place - 1 END))::INT AS band
        FROM ({CURRENT_VALUES}) JOIN indicator_rules USING (metric)
    )
"""

RULE_BAND_SIGNALS = f"""
    SELECT asset, rule_name, event_time, value, band, normalized_value, signal, btc_bias, message FROM ({_RULE_SCORED_VALUES})
"""

RULE_LAYER_SCORES = _layer_scores_sql(
    _active_signals_sql(
        f"SELECT *, rule_name AS indicator, event_time::DATE AS event_date FROM ({_RULE_SCORED_VALUES}) WHERE weight > 0"
    )
)

# Checks

MISSING_REQUIRED_COLUMNS = " UNION ALL ".join(
    f"SELECT '{name}' AS column_name, source, asset, metric, event_time, ingested_at FROM market_metrics WHERE {predicate}"
    for name, predicate in [
        ("metric", "metric IS NULL"),
        ("event_time", "event_time IS NULL"),
        ("value", "value IS NULL OR NOT isfinite(value)"),
    ]
)

DUPLICATE_TIMESTAMPS = """
    SELECT asset, metric, event_time, count(*) AS n_rows, count(DISTINCT source) AS n_sources,
        count(DISTINCT value) FILTER (isfinite(value)) AS n_values
    FROM market_metrics GROUP BY ALL HAVING count(*) > 1
"""

UNKNOWN_LABELS = " UNION ALL ".join(f"""
    SELECT '{column}' AS field_name, {column} AS term, count(*) AS n_rows,
        min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
    FROM market_metrics
    WHERE {column} IS NOT NULL AND {column} NOT IN (SELECT term FROM vocabulary WHERE vocabulary.field_name = '{column}')
    GROUP BY {column}
    """ for column in ["source", "market_type", "metric_family", "unit", "timeframe"])

OUT_OF_RANGE_VALUES = """
    SELECT source, asset, metric, event_time, value, ingested_at
    FROM market_metrics
    WHERE isfinite(value) AND NOT CASE
        WHEN metric IN ('btc_sopr', 'btc_rhodl_ratio', 'btc_mvrv', 'btc_market_cap') THEN value > 0
        WHEN metric IN ('btc_exchange_inflow', 'btc_exchange_outflow') THEN value >= 0
        WHEN metric = 'btc_nupl' THEN value < 1
    END
"""

_FRESHNESS_GROUP_ROWS = """
    SELECT *, 'daily' AS block, 1 AS warn_after_days, 3 AS error_after_days FROM market_metrics
    WHERE metric IN ('yield_2y', 'yield_10y', 'spx', 'ndx', 'dxy', 'vix', 'move', 'btc_price', 'btc_etf_net_flow',
        'btc_exchange_inflow', 'btc_exchange_outflow', 'btc_rhodl_ratio')
    UNION ALL SELECT *, 'weekly', 10, 14 FROM market_metrics WHERE timeframe = '1wk'
    UNION ALL SELECT *, 'monthly', 40, 60 FROM market_metrics WHERE timeframe = '1mo'
    UNION ALL SELECT *, 'delayed', 8, 10 FROM market_metrics WHERE source = 'Ledgerwyn'
"""
_AGE_SECONDS = "((epoch_us(TIMESTAMPTZ '2026-02-19 00:00:00+00') - epoch_us(max(ingested_at))) // 1000000)"

SOURCE_FRESHNESS = f"""
    SELECT asset, block, max(ingested_at) AS last_loaded_at, {_AGE_SECONDS} AS age_seconds,
        CASE WHEN age_seconds > error_after_days * 86400 THEN 'error'
            WHEN age_seconds > warn_after_days * 86400 THEN 'warn' ELSE 'pass' END AS status
    FROM ({_FRESHNESS_GROUP_ROWS}) GROUP BY asset, block, warn_after_days, error_after_days
"""

STALE_METRICS = f"""
    SELECT asset, block, metric, max(ingested_at) AS last_loaded_at, error_after_days,
        ((({_AGE_SECONDS} + 4320) // 8640) * 0.1)::DECIMAL(10, 1) AS days_since_last_load
    FROM ({_FRESHNESS_GROUP_ROWS}) GROUP BY asset, block, metric, error_after_days
    HAVING {_AGE_SECONDS} > error_after_days * 86400
"""

FRESHNESS_COVERAGE_GAPS = f"""
    WITH catalog AS (
        SELECT series, nullif(asset_code, '') AS asset, if(metric_code <> '', metric_code, series) AS metric
        FROM series_catalog
    )
    SELECT catalog.*, if(count(ingested_at) = 0, 'never_loaded', 'unwatched') AS reason,
        max(ingested_at) AS last_loaded_at
    FROM catalog
    ANTI JOIN ({_FRESHNESS_GROUP_ROWS}) AS watched
        ON catalog.asset IS NOT DISTINCT FROM watched.asset AND catalog.metric = watched.metric
    LEFT JOIN market_metrics AS stored
        ON catalog.asset IS NOT DISTINCT FROM stored.asset AND catalog.metric = stored.metric
    GROUP BY catalog.series, catalog.asset, catalog.metric
"""

DUPLICATE_SIGNAL_DAYS = f"""
    SELECT asset, indicator, event_date, count(*) AS n_rows, count(DISTINCT signal) AS n_signals
    FROM ({STACKED_SIGNALS}) GROUP BY ALL HAVING count(*) > 1
"""

OVERDUE_SIGNALS = " UNION ALL ".join(
    f"""
    SELECT asset, '{name}' AS indicator, event_time,
        row_number() OVER (PARTITION BY asset ORDER BY event_time) AS row_position
    FROM ({query}) QUALIFY row_position >= {first_signal_row} AND signal IS NULL
    """
    for name, query, first_signal_row in [
        ("fed_balance_sheet", FED_BALANCE_SHEET, 2),
        ("china_m2", CHINA_M2, 132),
        ("eurozone_m3", EUROZONE_M3, 192),
        ("nasdaq_tech_risk", NASDAQ_TECH_RISK, 200),
        ("usa_m2", USA_M2, 252),
    ]
)

STALE_YIELD_LEGS = f"""
    SELECT asset, count(*) FILTER (later_short = 0) AS dgs2_trailing_rows,
        count(*) FILTER (later_long = 0) AS dgs10_trailing_rows
    FROM (
        SELECT asset, count(short) OVER backwards AS later_short, count(long) OVER backwards AS later_long
        FROM ({_pivot_metrics_sql(short="yield_2y", long="yield_10y")})
        WINDOW backwards AS (PARTITION BY asset ORDER BY event_time DESC)
    )
    GROUP BY asset HAVING dgs2_trailing_rows > 5 OR dgs10_trailing_rows > 5
"""

MISSING_INDICATORS = f"""
    WITH present AS (SELECT DISTINCT asset, layer, indicator FROM ({STACKED_SIGNALS})),
    expected(layer, indicator) AS (VALUES {", ".join(str(member[:2]) for member in _LAYER_MEMBERS)})
    SELECT asset, layer, expected.indicator FROM present JOIN expected USING (layer)
    EXCEPT SELECT * FROM present
"""

REFERENCE_MISMATCHES = f"""
    SELECT point_id, points.asset, indicator_name, points.event_date, expected_signal, signal AS actual_signal,
        expected_normalized_value, normalized_value AS actual_normalized_value,
        if(event_time IS NULL, 'no_row', 'mismatch') AS problem
    FROM reference_points AS points LEFT JOIN ({STACKED_SIGNALS}) AS stack
        ON points.asset IS NOT DISTINCT FROM stack.asset AND indicator_name = indicator
            AND points.event_date = stack.event_date
    QUALIFY row_number() OVER (PARTITION BY point_id ORDER BY event_time DESC) = 1
        AND (signal IS DISTINCT FROM expected_signal OR normalized_value IS DISTINCT FROM expected_normalized_value)
"""

INVARIANT_COUNTS = f"""
    WITH scores AS MATERIALIZED ({LAYER_SCORES}),
    verdicts(asset, rule_name, holds) AS (
        SELECT asset, 'spread_needs_both_legs', (raw_diff IS NULL) = (dgs2 IS NULL OR dgs10 IS NULL)
            FROM ({YIELD_CURVE})
        UNION ALL SELECT asset, 'nupl_below_one', nupl < 1 FROM ({BTC_NUPL}) WHERE nupl IS NOT NULL
        UNION ALL SELECT asset, 'realized_cap_positive', realized_cap > 0 FROM ({BTC_MVRV_ZSCORE})
            WHERE realized_cap IS NOT NULL
        UNION ALL SELECT asset, 'session_flow_nonzero', net_flow_musd <> 0 FROM ({BTC_ETF_NET_FLOW})
        UNION ALL SELECT asset, 'signal_needs_coverage', (layer_signal IS NULL) = (layer_coverage < 0.70) FROM scores
        UNION ALL SELECT asset, 'score_in_range', abs(layer_score) <= 1 FROM scores WHERE layer_score IS NOT NULL
        UNION ALL SELECT asset, 'onchain_start', signal_date >= DATE '2022-11-26' OR layer_signal IS NULL FROM scores
            WHERE layer = 'onchain'
    )
    SELECT asset, rule_name, count(*) AS rows_tested, count(*) FILTER (NOT holds) AS rows_failed
    FROM verdicts GROUP BY ALL
"""

FORMULA_COUNTS = f"""
    WITH nupl AS MATERIALIZED ({BTC_NUPL}), zscore AS MATERIALIZED ({BTC_MVRV_ZSCORE}),
    verdicts(asset, indicator, rule_name, holds) AS (
        SELECT asset, 'btc_nupl', 'null_mask', (nupl IS NULL) = (year(event_time) < 2012 OR mvrv IS NULL OR mvrv <= 0)
            FROM nupl
        UNION ALL SELECT asset, 'btc_nupl', 'formula', abs(nupl - (1 - 1 / mvrv)) < 1e-9
            FROM nupl WHERE nupl IS NOT NULL
        UNION ALL SELECT asset, 'btc_mvrv_zscore', 'null_mask', (mvrv_z IS NULL) = (year(event_time) < 2012
            OR n_obs < 365 OR market_cap IS NULL OR coalesce(mvrv, 0) <= 0 OR coalesce(market_cap_std, 0) <= 0)
            FROM zscore
        UNION ALL SELECT asset, 'btc_mvrv_zscore', 'formula',
            market_cap_std > 0 AND abs(mvrv_z - (market_cap - realized_cap) / market_cap_std) < 1e-9
            FROM zscore WHERE mvrv_z IS NOT NULL
        UNION ALL SELECT asset, 'btc_mvrv_zscore', 'realized_cap_formula',
            abs(realized_cap - market_cap / mvrv) < 1e-6 * market_cap FROM zscore WHERE realized_cap IS NOT NULL
        UNION ALL SELECT asset, 'btc_nupl', 'signal_mask', (signal IS NULL) = (nupl IS NULL) FROM nupl
        UNION ALL SELECT asset, 'btc_mvrv_zscore', 'signal_mask', (signal IS NULL) = (mvrv_z IS NULL) FROM zscore
        UNION ALL SELECT asset, 'btc_sopr', 'signal_mask', (signal IS NULL) = (sopr IS NULL) FROM ({BTC_SOPR})
        UNION ALL SELECT asset, 'btc_rhodl_ratio', 'signal_mask', (signal IS NULL) = (rhodl IS NULL)
            FROM ({BTC_RHODL_RATIO})
        UNION ALL SELECT asset, 'btc_exchange_net_flow', 'signal_mask', (signal IS NULL) = (net_flow_btc IS NULL)
            FROM ({BTC_EXCHANGE_NET_FLOW})
    )
    SELECT asset, indicator, rule_name, count(*) AS rows_tested, count(*) FILTER (holds IS NOT TRUE) AS rows_failed
    FROM verdicts GROUP BY ALL
"""

_BIASES = " UNION ALL ".join(
    f"SELECT asset, '{name}' AS indicator, btc_bias FROM ({query})"
    for _, name, query, _, _ in _LAYER_MEMBERS
    if RULES[name].messages
)

DOMAIN_COUNTS = f"""
    WITH stack AS MATERIALIZED ({STACKED_SIGNALS}),
    verdicts(asset, indicator, rule_name, holds) AS (
        SELECT asset, indicator, 'signal_accepted', signal IN ('BULLISH', 'NEUTRAL', 'BEARISH') FROM stack
        UNION ALL SELECT asset, indicator, 'bias_accepted', btc_bias IN ('positive', 'neutral', 'negative')
            FROM ({_BIASES})
        UNION ALL SELECT asset, 'btc_sopr', 'measure_positive', sopr > 0 FROM ({BTC_SOPR})
        UNION ALL SELECT asset, 'btc_rhodl_ratio', 'measure_positive', rhodl > 0 FROM ({BTC_RHODL_RATIO})
        UNION ALL SELECT asset, indicator, 'stack_member',
            (layer, indicator) IN ({", ".join(str(member[:2]) for member in _LAYER_MEMBERS)}) FROM stack
        UNION ALL SELECT asset, indicator, 'stack_expiry',
            max_age_days IS NOT NULL AND (layer <> 'onchain' OR max_age_days IN (3, 10)) FROM stack
        UNION ALL SELECT asset, indicator, 'stack_weight', weight IS NOT NULL FROM stack
        UNION ALL SELECT asset, indicator, 'data_age',
            data_age_days >= 0 AND (as_of_date IS NULL OR data_age_days <= if(indicator = 'btc_sopr', 10, 3))
            FROM ({SIGNALS_AS_OF}) WHERE layer = 'onchain'
    )
    SELECT asset, indicator, rule_name, count(*) AS rows_tested, count(*) FILTER (NOT holds) AS rows_failed
    FROM verdicts WHERE holds IS NOT NULL GROUP BY ALL
"""

DATA_TEST_RESULTS = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS check_name, '{severity}' AS severity, coalesce({count_expr}, 0)::BIGINT AS n_violations,
        CASE WHEN n_violations = 0 THEN 'pass' WHEN severity = 'warn' THEN 'warn' ELSE 'fail' END AS status
    FROM ({query})
    """
    for name, severity, count_expr, query in [
        ("check_required_columns", "error", "count(*)", MISSING_REQUIRED_COLUMNS),
        ("check_duplicate_observations", "error", "count(*)", DUPLICATE_TIMESTAMPS),
        ("check_stack_grain", "error", "count(*)", DUPLICATE_SIGNAL_DAYS),
        ("check_accepted_values", "error", "count(*)", UNKNOWN_LABELS),
        ("check_value_ranges", "error", "count(*)", OUT_OF_RANGE_VALUES),
        ("check_model_invariants", "error", "sum(rows_failed)", INVARIANT_COUNTS),
        ("check_stale_metrics", "warn", "count(*)", STALE_METRICS),
        ("check_warmup", "error", "count(*)", OVERDUE_SIGNALS),
        ("check_trailing_imputation", "error", "count(*)", STALE_YIELD_LEGS),
        ("check_layer_complete", "error", "count(*)", MISSING_INDICATORS),
        ("check_reference_points", "warn", "count(*)", REFERENCE_MISMATCHES),
    ]
)

# Audits

CONTINUITY_PROFILE = """
    SELECT asset, metric, count(*) AS n_rows, count(DISTINCT day) AS n_dates,
        count(*) - count(DISTINCT event_time) AS n_duplicates,
        count(*) FILTER (event_time <> day::TIMESTAMPTZ) AS n_off_midnight,
        count(*) FILTER (value IS NULL OR NOT isfinite(value)) AS n_missing_values,
        min(day) AS first_date, max(day) AS last_date, last_date - first_date + 1 - n_dates AS missing_days,
        greatest(max(step) - 1, 0) AS longest_gap_days
    FROM (
        SELECT *, event_time::DATE AS day, day - lag(day) OVER (PARTITION BY asset, metric ORDER BY event_time) AS step
        FROM market_metrics WHERE metric IS NOT NULL AND event_time IS NOT NULL
    )
    GROUP BY asset, metric
"""

REVISION_DELAYS = """
    WITH versions AS (
        SELECT source, metric, first_value(value) OVER deliveries AS original,
            last_value(value) OVER deliveries AS final,
            ingested_at::DATE - event_time::DATE AS delay, asset, event_time, value
        FROM market_metrics WHERE metric IS NOT NULL AND event_time IS NOT NULL AND isfinite(value)
        WINDOW deliveries AS (
            PARTITION BY source, asset, metric, event_time ORDER BY ingested_at, value
            ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING
        )
    ),
    observations AS (
        SELECT source, metric, original, final, min(delay) FILTER (value = final AND final <> original) AS delay
        FROM versions GROUP BY source, asset, metric, event_time, original, final
    )
    SELECT source, metric, count(*) AS n_observations, count(delay) AS n_revised,
        count(*) FILTER (delay >= 30) AS n_beyond_window, max(delay)::INT AS max_delay_days,
        max(abs(final / nullif(original, 0) - 1)) FILTER (delay IS NOT NULL) AS max_relative_change
    FROM observations GROUP BY ALL
"""

PERIOD_EXTREMES = f"""
    SELECT asset, metric, period_name, count(*) AS n_values,
        min(value) AS min_value, first(event_time ORDER BY value, event_time) AS min_time,
        max(value) AS max_value, first(event_time ORDER BY value DESC, event_time) AS max_time,
        median(value) AS median_value, avg(value) AS mean_value
    FROM ({CURRENT_VALUES}) JOIN market_periods
        ON event_time::DATE BETWEEN start_date AND coalesce(end_date, DATE 'infinity')
    WHERE value IS NOT NULL GROUP BY ALL
"""

PAYLOAD_AUDIT = r"""
    WITH parsed AS MATERIALIZED (
        SELECT metric, value, payload,
            if(json_valid(payload) AND ltrim(payload) LIKE '{%', payload, NULL)::JSON AS record
        FROM market_metrics WHERE metric IS NOT NULL
    ),
    figures AS (
        SELECT *,
            [key FOR key IN [metric, 'value', 'OBS_VALUE', 'Close', 'total'] IF key IN json_keys(record)][1] AS key,
            trim(json_extract_string(record, '/' || key)) AS text,
            if(regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'),
                try_cast(text AS DOUBLE), NULL) AS figure,
            isfinite(figure) AND isfinite(value) AS is_compared,
            CASE WHEN json_type(record, '$.etfs') = 'OBJECT'
                    AND json_type(record, '$.total') SIMILAR TO 'DOUBLE|U?BIGINT'
                THEN json_extract(record, '$.total')::DOUBLE - coalesce(list_sum([
                    flow::DOUBLE FOR flow IN json_extract(record, '$.etfs.*')
                    IF json_type(flow) SIMILAR TO 'DOUBLE|U?BIGINT'
                ]), 0)
            END AS fund_gap
        FROM parsed
    )
    SELECT metric, count(*) AS n_rows, count(*) - count(payload) AS n_without,
        count(payload) - count(record) AS n_unparsable, count(*) FILTER (is_compared) AS n_compared,
        count(*) FILTER (is_compared AND abs(value - figure) > 1e-9 * greatest(abs(value), abs(figure)))
            AS n_value_mismatch,
        count(*) FILTER (abs(fund_gap) > 0.05) AS n_fund_mismatch
    FROM figures GROUP BY metric
"""

PROVIDER_RECONCILIATION = " UNION ALL ".join(
    f"""
    SELECT derived.asset, '{name}' AS indicator, count(*) AS n_pairs, max(abs({measure} - value)) AS max_abs_diff,
        max(abs({measure} - value) / nullif(abs({measure}), 0)) AS max_rel_diff,
        if(count(DISTINCT {measure}) > 1 AND count(DISTINCT value) > 1, corr({measure}, value), NULL) AS correlation,
        sum((len([e FOR e IN {edges} IF e <= {measure}]) <> len([e FOR e IN {edges} IF e <= value]))::INT)::BIGINT
            AS band_mismatches
    FROM ({query}) AS derived JOIN ({CURRENT_VALUES}) AS published
        ON derived.asset IS NOT DISTINCT FROM published.asset AND derived.event_time = published.event_time
    WHERE metric = '{name}' AND {measure} IS NOT NULL AND value IS NOT NULL
    GROUP BY derived.asset
    """
    for name, query, measure, edges in [
        ("btc_nupl", BTC_NUPL, "nupl", "[0, 0.3, 0.6, 0.7]"),
        ("btc_mvrv_zscore", BTC_MVRV_ZSCORE, "mvrv_z", "[0, 2, 4, 7]"),
        ("btc_realized_price", BTC_REALIZED_PRICE, "realized_price", "NULL::DOUBLE[]"),
    ]
)

PROVIDER_DATE_SHIFT = f"""
    SELECT derived.asset, shift_days::INT AS shift_days, count(*) AS n_pairs, avg(abs(nupl - value)) AS mean_abs_diff,
        row_number() OVER (PARTITION BY derived.asset ORDER BY mean_abs_diff, abs(shift_days), shift_days) = 1
            AS is_best
    FROM (SELECT *, unnest(generate_series(-21, 21)) AS shift_days FROM ({BTC_NUPL})) AS derived
    JOIN ({CURRENT_VALUES}) AS published
        ON derived.asset IS NOT DISTINCT FROM published.asset
            AND epoch_us(derived.event_time) + shift_days * 86400000000 = epoch_us(published.event_time)
    WHERE metric = 'btc_nupl' AND nupl IS NOT NULL AND value IS NOT NULL
    GROUP BY derived.asset, shift_days HAVING count(*) >= 30
"""

ONCHAIN_MEASURES = " UNION ALL ".join(
    f"""
    SELECT asset, '{name}' AS indicator, event_time, {measure} AS measure, normalized_value, {edges}::DOUBLE[] AS edges
    FROM ({query}) WHERE {measure} IS NOT NULL
    """
    for name, query, measure, edges in [
        ("btc_nupl", BTC_NUPL, "nupl", [0, 0.3, 0.6, 0.7]),
        ("btc_mvrv_zscore", BTC_MVRV_ZSCORE, "mvrv_z", [0, 2, 4, 7]),
        ("btc_sopr", BTC_SOPR, "sopr", [0.90, 0.98, 1.00, 1.05]),
        ("btc_rhodl_ratio", BTC_RHODL_RATIO, "rhodl", [350, 1000, 5000, 22000]),
    ]
)

NEAREST_TO_BAND_EDGES = f"""
    SELECT asset, indicator, cut::DECIMAL(9, 2) AS edge, if(measure >= cut, 'at_or_above', 'below') AS side,
        event_time, measure, normalized_value
    FROM (SELECT *, unnest(edges) AS cut FROM ({ONCHAIN_MEASURES}))
    QUALIFY row_number() OVER (
        PARTITION BY asset, indicator, cut, side ORDER BY if(side = 'below', -measure, measure), event_time
    ) = 1
"""

SIGNAL_DISTRIBUTION = f"""
    SELECT DISTINCT asset, indicator, year(event_time)::INT AS year,
        normalized_value::DECIMAL(2, 1) AS normalized_value, signal,
        count(*) OVER (PARTITION BY asset, indicator, year, stack.normalized_value) AS n_rows,
        n_rows / count(*) OVER (PARTITION BY asset, indicator, year) AS band_share,
        count(*) OVER (PARTITION BY asset, indicator, year, signal) AS signal_rows
    FROM ({STACKED_SIGNALS}) AS stack
"""

SIGNAL_AGREEMENT = f"""
    WITH closes AS MATERIALIZED (
        SELECT asset, indicator, event_time::DATE AS day, signal
        FROM (
            SELECT asset, indicator, event_time, signal FROM ({STACKED_SIGNALS}) WHERE layer = 'onchain'
            UNION ALL SELECT asset, 'btc_realized_price', event_time, signal FROM ({BTC_REALIZED_PRICE})
        )
        QUALIFY row_number() OVER (PARTITION BY asset, indicator, day ORDER BY event_time DESC) = 1
            AND signal IS NOT NULL
    )
    SELECT a.asset, period_name, a.indicator AS indicator_a, b.indicator AS indicator_b, count(*) AS n_days,
        count(*) FILTER (a.signal <> b.signal) / count(*) AS share_different,
        count(*) FILTER (a.signal <> b.signal AND 'NEUTRAL' NOT IN (a.signal, b.signal)) / count(*) AS share_opposite
    FROM closes AS a
    JOIN closes AS b ON a.asset IS NOT DISTINCT FROM b.asset AND a.day = b.day AND a.indicator < b.indicator
    JOIN market_periods ON a.day BETWEEN start_date AND coalesce(end_date, DATE 'infinity')
    GROUP BY ALL
"""

INDICATOR_HISTORY_SPAN = f"""
    SELECT asset, indicator, min(event_date) AS history_from, max(event_date) AS history_to,
        min(event_date) FILTER (signal IS NOT NULL) AS signal_from, count(*) AS n_rows,
        count(*) FILTER (signals_so_far = 0) AS warmup_rows,
        count(*) FILTER (signals_so_far > 0 AND signal IS NULL) AS later_null_rows
    FROM (
        SELECT *, count(signal) OVER (PARTITION BY asset, indicator ORDER BY event_time) AS signals_so_far
        FROM ({STACKED_SIGNALS})
    )
    GROUP BY ALL
"""

# Studies

DAILY_PRICES = f"""
    SELECT asset, event_time::DATE AS day, arg_max(value, event_time) AS price
    FROM ({CURRENT_VALUES}) WHERE metric = 'btc_price' AND value > 0 GROUP BY ALL
"""

LAYER_SIGNAL_BACKTEST = f"""
    WITH prices AS MATERIALIZED ({DAILY_PRICES})
    SELECT layer, layer_signal, horizon_days, count(*) AS n_cases, count(*) FILTER (later.price > today.price) AS n_up,
        avg(later.price / today.price - 1) AS mean_return
    FROM (SELECT *, unnest([7, 30, 90]) AS horizon_days FROM ({LAYER_SCORES}) WHERE layer_signal IS NOT NULL) AS scores
    JOIN prices AS today ON scores.asset IS NOT DISTINCT FROM today.asset AND today.day = signal_date
    JOIN prices AS later ON scores.asset IS NOT DISTINCT FROM later.asset AND later.day = signal_date + horizon_days
    GROUP BY ALL
"""

REGIME_OUTLOOK = f"""
    WITH RECURSIVE scores AS MATERIALIZED (SELECT * FROM ({LAYER_SCORES}) WHERE layer_signal IS NOT NULL),
    signals(name) AS (VALUES ('BULLISH'), ('NEUTRAL'), ('BEARISH')),
    one_day AS MATERIALIZED (
        SELECT today.asset, today.layer, a.name AS from_signal, b.name AS to_signal,
            coalesce(
                count(*) FILTER (today.layer_signal = a.name AND tomorrow.layer_signal = b.name)
                    / nullif(count(*) FILTER (today.layer_signal = a.name), 0),
                (a.name = b.name)::INT
            ) AS probability
        FROM scores AS today JOIN scores AS tomorrow
            ON today.asset IS NOT DISTINCT FROM tomorrow.asset AND today.layer = tomorrow.layer
                AND today.signal_date + 1 = tomorrow.signal_date,
            signals AS a, signals AS b
        GROUP BY today.asset, today.layer, a.name, b.name
    ),
    walk AS (
        SELECT asset, layer, from_signal, to_signal, 1 AS horizon_days, probability FROM one_day
        UNION ALL
        SELECT walk.asset, walk.layer, walk.from_signal, step.to_signal, horizon_days + 1,
            sum(walk.probability * step.probability)
        FROM walk JOIN one_day AS step
            ON walk.asset IS NOT DISTINCT FROM step.asset AND walk.layer = step.layer
                AND walk.to_signal = step.from_signal
        WHERE horizon_days < 30 GROUP BY ALL
    )
    SELECT * FROM walk WHERE horizon_days IN (1, 7, 30)
"""

REDUNDANT_METRIC_GROUPS = f"""
    WITH RECURSIVE readings AS MATERIALIZED (SELECT * FROM ({CURRENT_VALUES}) WHERE value IS NOT NULL),
    links AS MATERIALIZED (
        SELECT a.asset, a.metric, b.metric AS neighbour
        FROM readings AS a JOIN readings AS b
            ON a.asset IS NOT DISTINCT FROM b.asset AND a.event_time = b.event_time AND a.metric <> b.metric
        GROUP BY ALL
        HAVING count(*) >= 30 AND min(a.value) < max(a.value) AND min(b.value) < max(b.value)
            AND abs(corr(a.value, b.value)) >= 0.9
    ),
    reachable AS (
        SELECT DISTINCT asset, metric, metric AS reached FROM readings
        UNION
        SELECT reachable.asset, reachable.metric, neighbour
        FROM reachable JOIN links ON reachable.asset IS NOT DISTINCT FROM links.asset AND reached = links.metric
    )
    SELECT asset, metric, min(reached) AS group_name, count(*) AS group_size,
        (SELECT count(*) FROM links
            WHERE links.asset IS NOT DISTINCT FROM reachable.asset AND links.metric = reachable.metric) AS n_links
    FROM reachable GROUP BY asset, metric
"""
