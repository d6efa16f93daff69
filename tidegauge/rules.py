"""Business constants: indicator inputs and score bands, layer weights, expiry periods and freshness thresholds.

Each is defined once. In particular, an indicator's expiry reuses the error threshold of its feed's
freshness group, so the layers and the freshness checks stay consistent.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from decimal import Decimal
from math import isfinite


@dataclass(frozen=True)
class IndicatorRule:
    """Input metrics and scoring configuration for an indicator.

    `inputs` maps each input column of the formula to a stored metric, and `measure` is the derived column.
    `edges` are the ascending boundaries between the bands in `scores`; lower bounds are inclusive. If
    `looks_back` is false, only data at the current timestamp is needed. `messages` maps scores to descriptions.
    """

    inputs: Mapping[str, str]
    measure: str
    edges: tuple[float, ...]
    scores: tuple[float, ...]
    looks_back: bool = True
    messages: Mapping[float, str] | None = None

    def __post_init__(self) -> None:
        if (
            list(self.edges) != sorted(set(self.edges))
            or len(self.scores) != len(self.edges) + 1
        ):
            raise ValueError(
                f"The bands of {self.measure} need ascending edges and one more score than edges"
            )


HIGH_IS_BULLISH = (-1.0, -0.6, 0.0, 0.6, 1.0)
HIGH_IS_BEARISH = (1.0, 0.6, 0.0, -0.6, -1.0)

MONEY_GROWTH_MESSAGES = {
    -1.0: "Money growth is among the weakest of recent history.",
    -0.6: "Money growth is weaker than usual.",
    0.0: "Money growth is in its usual range.",
    0.6: "Money growth is stronger than usual.",
    1.0: "Money growth is among the strongest of recent history.",
}

# The built-in indicators.
RULES = {
    "yield_curve": IndicatorRule(
        inputs={"short_yield": "yield_2y", "long_yield": "yield_10y"},
        measure="raw_diff",
        edges=(-1.0, -0.25, 0.25, 1.0),
        scores=HIGH_IS_BULLISH,
    ),
    "fed_balance_sheet": IndicatorRule(
        inputs={"millions": "fed_liquidity"},
        measure="delta",
        edges=(-2e10, -5e9, 5e9, 2e10),
        scores=HIGH_IS_BULLISH,
    ),
    "dxy": IndicatorRule(
        inputs={"value": "dxy"},
        measure="distance",
        edges=(-0.05, -0.01, 0.01, 0.05),
        scores=HIGH_IS_BEARISH,
    ),
    "spx": IndicatorRule(
        inputs={"value": "spx"},
        measure="distance",
        edges=(-0.10, -0.02, 0.02, 0.10),
        scores=HIGH_IS_BULLISH,
    ),
    "nasdaq_tech_risk": IndicatorRule(
        inputs={"value": "ndx"},
        measure="distance_to_ma200",
        edges=(-0.10, -0.02, 0.02, 0.10),
        scores=HIGH_IS_BULLISH,
        messages={
            -1.0: "Technology stocks are far below their long-term trend.",
            -0.6: "Technology stocks are below their long-term trend.",
            0.0: "Technology stocks are close to their long-term trend.",
            0.6: "Technology stocks are above their long-term trend.",
            1.0: "Technology stocks are far above their long-term trend.",
        },
    ),
    "vix": IndicatorRule(
        inputs={"value": "vix"},
        measure="zscore",
        edges=(-1.0, -0.5, 0.5, 1.0),
        scores=HIGH_IS_BEARISH,
    ),
    "move": IndicatorRule(
        inputs={"value": "move"},
        measure="zscore",
        edges=(-1.0, -0.5, 0.5, 1.0),
        scores=HIGH_IS_BEARISH,
    ),
    "usa_m2": IndicatorRule(
        inputs={"value": "m2_usa"},
        measure="yoy_percentile",
        edges=(0.1, 0.3, 0.7, 0.9),
        scores=HIGH_IS_BULLISH,
        messages=MONEY_GROWTH_MESSAGES,
    ),
    "eurozone_m3": IndicatorRule(
        inputs={"value": "m3_eurozone"},
        measure="yoy_percentile",
        edges=(0.1, 0.3, 0.7, 0.9),
        scores=HIGH_IS_BULLISH,
        messages=MONEY_GROWTH_MESSAGES,
    ),
    "china_m2": IndicatorRule(
        inputs={"value": "m2_china"},
        measure="yoy_percentile",
        edges=(0.1, 0.3, 0.7, 0.9),
        scores=HIGH_IS_BULLISH,
        messages=MONEY_GROWTH_MESSAGES,
    ),
    "btc_etf_net_flow": IndicatorRule(
        inputs={"net_flow_musd": "btc_etf_net_flow"},
        measure="net_flow_musd",
        edges=(-100.0, 200.0),
        scores=(-1.0, 0.0, 1.0),
        messages={
            -1.0: "A large amount left the funds.",
            -0.6: "Money has left the funds for five sessions in a row.",
            0.0: "Fund flows show no clear direction.",
            0.6: "Money has entered the funds for five sessions in a row.",
            1.0: "A large amount entered the funds.",
        },
    ),
    "btc_exchange_net_flow": IndicatorRule(
        inputs={
            "inflow_btc": "btc_exchange_inflow",
            "outflow_btc": "btc_exchange_outflow",
        },
        measure="net_flow_btc",
        edges=(-5000.0, -2000.0, 2000.0, 5000.0),
        scores=HIGH_IS_BULLISH,
        messages={
            -1.0: "Deposits on exchanges are heavy or persistent, which points to selling.",
            -0.6: "More coins are arriving on exchanges than leaving.",
            0.0: "Exchange flows are balanced.",
            0.6: "More coins are leaving exchanges than arriving.",
            1.0: "Withdrawals from exchanges are heavy or persistent, which points to accumulation.",
        },
    ),
    "btc_nupl": IndicatorRule(
        inputs={"mvrv": "btc_mvrv"},
        measure="nupl",
        edges=(0.0, 0.3, 0.6, 0.7),
        scores=HIGH_IS_BEARISH,
        looks_back=False,
        messages={
            1.0: "Holders as a whole are at a loss.",
            0.6: "Holders have little unrealized profit.",
            0.0: "Unrealized profit is at mid-cycle levels.",
            -0.6: "Unrealized profit is high enough to tempt sellers.",
            -1.0: "Unrealized profit is at the levels of past cycle tops.",
        },
    ),
    "btc_mvrv_zscore": IndicatorRule(
        inputs={"market_cap": "btc_market_cap", "mvrv": "btc_mvrv"},
        measure="mvrv_z",
        edges=(0.0, 2.0, 4.0, 7.0),
        scores=HIGH_IS_BEARISH,
        messages={
            1.0: "The market trades below its realized value.",
            0.6: "The market trades a little above its realized value.",
            0.0: "The premium over realized value is moderate.",
            -0.6: "The premium over realized value is stretched.",
            -1.0: "The premium over realized value is at the levels of past cycle tops.",
        },
    ),
    "btc_sopr": IndicatorRule(
        inputs={"ratio": "btc_sopr"},
        measure="sopr",
        edges=(0.90, 0.98, 1.00, 1.05),
        scores=(1.0, 0.6, 0.0, -0.3, -0.6),
        looks_back=False,
        messages={
            1.0: "Coins are being sold at a heavy loss.",
            0.6: "Coins are being sold at a loss.",
            0.0: "Coins are changing hands at about their cost.",
            -0.3: "Holders are taking modest profits.",
            -0.6: "Holders are taking large profits.",
        },
    ),
    "btc_rhodl_ratio": IndicatorRule(
        inputs={"ratio": "btc_rhodl_ratio"},
        measure="rhodl",
        edges=(350.0, 1000.0, 5000.0, 22000.0),
        scores=HIGH_IS_BEARISH,
        looks_back=False,
        messages={
            1.0: "Long-term holders dominate, as at past cycle bottoms.",
            0.6: "Little new money is active.",
            0.0: "New and long-term holders are in balance.",
            -0.6: "New money is becoming dominant.",
            -1.0: "New money dominates, as at past cycle tops.",
        },
    ),
    "btc_realized_price": IndicatorRule(
        inputs={
            "market_cap": "btc_market_cap",
            "mvrv": "btc_mvrv",
            "supply": "btc_supply",
        },
        measure="distance",
        edges=(-0.30, -0.05, 0.05, 0.30),
        scores=(1.0, 0.6, 0.0, 0.6, -0.6),
        looks_back=False,
        messages={
            1.0: "The price is far below holders' average cost.",
            0.6: "The price is within reach of holders' average cost.",
            0.0: "The price is at holders' average cost.",
            -0.6: "The price is far above holders' average cost.",
        },
    ),
}


@dataclass(frozen=True)
class FreshnessGroup:
    """Freshness thresholds for a group of feeds, defined as the stored rows whose `column` value is in `terms`."""

    name: str
    column: str
    terms: tuple[str, ...]
    warn_after_days: int
    error_after_days: int


# The metrics that are expected to load every day.
DAILY_METRICS = (
    "yield_2y",
    "yield_10y",
    "spx",
    "ndx",
    "dxy",
    "vix",
    "move",
    "btc_price",
    "btc_etf_net_flow",
    "btc_exchange_inflow",
    "btc_exchange_outflow",
    "btc_rhodl_ratio",
)

DAILY = FreshnessGroup(
    "daily", "metric", DAILY_METRICS, warn_after_days=1, error_after_days=3
)
WEEKLY = FreshnessGroup(
    "weekly", "timeframe", ("1wk",), warn_after_days=10, error_after_days=14
)
MONTHLY = FreshnessGroup(
    "monthly", "timeframe", ("1mo",), warn_after_days=40, error_after_days=60
)
DELAYED = FreshnessGroup(
    "delayed", "source", ("Ledgerwyn",), warn_after_days=8, error_after_days=10
)
FRESHNESS_GROUPS = (DAILY, WEEKLY, MONTHLY, DELAYED)


@dataclass(frozen=True)
class LayerMember:
    """An indicator's configuration within a layer: its weight and the number of days an observation stays valid."""

    indicator: str
    weight: float
    max_age_days: int

    def __post_init__(self) -> None:
        if (
            type(self.weight) not in (int, float, Decimal)
            or not isfinite(self.weight)
            or self.weight <= 0
        ):
            raise ValueError(
                f"{self.indicator} needs a positive numeric weight, not {self.weight!r}"
            )
        if type(self.max_age_days) is not int or self.max_age_days < 0:
            raise ValueError(
                f"{self.indicator} needs an expiry in whole days, not {self.max_age_days!r}"
            )


# The indicators of each layer, in the column order of its published table.
LAYERS = {
    "macro": (
        LayerMember("yield_curve", 1.3, DAILY.error_after_days),
        LayerMember("fed_balance_sheet", 1.3, WEEKLY.error_after_days),
        LayerMember("dxy", 1.1, DAILY.error_after_days),
        LayerMember("vix", 0.9, DAILY.error_after_days),
        LayerMember("spx", 1.1, DAILY.error_after_days),
        LayerMember("nasdaq_tech_risk", 1.1, DAILY.error_after_days),
        LayerMember("move", 1.1, DAILY.error_after_days),
        LayerMember("eurozone_m3", 0.9, MONTHLY.error_after_days),
        LayerMember("usa_m2", 1.1, MONTHLY.error_after_days),
        LayerMember("china_m2", 1.1, MONTHLY.error_after_days),
    ),
    "crypto_liquidity": (
        LayerMember("btc_etf_net_flow", 1.3, DAILY.error_after_days),
        LayerMember("btc_exchange_net_flow", 1.1, DAILY.error_after_days),
    ),
    "onchain": (
        LayerMember("btc_nupl", 0.9, DAILY.error_after_days),
        LayerMember("btc_mvrv_zscore", 1.1, DAILY.error_after_days),
        LayerMember("btc_sopr", 0.7, DELAYED.error_after_days),
        LayerMember("btc_rhodl_ratio", 1.1, DAILY.error_after_days),
    ),
}

LAYER_BY_INDICATOR = {
    member.indicator: layer for layer, members in LAYERS.items() for member in members
}

# A layer is scored only if the indicators with a signal account for at least this fraction of its total weight.
MIN_COVERAGE = Decimal("0.70")

# Inclusive lower bounds for BULLISH and NEUTRAL layer scores. Anything lower is BEARISH.
LAYER_BULLISH_THRESHOLD = Decimal("0.3")
LAYER_NEUTRAL_THRESHOLD = Decimal("-0.3")

SIGNALS = ("BULLISH", "NEUTRAL", "BEARISH")

# Lookback window that the daily refresh re-merges, since providers revise values for about a month.
REFRESH_WINDOW_DAYS = 30
