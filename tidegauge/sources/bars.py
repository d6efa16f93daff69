"""Build daily, weekly and monthly OHLCV bars. The observation table stores only one value per bar."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegauge.functions.expressions import finite_or_null
from tidegauge.schemas import PRICE_BARS
from tidegauge.sources.folders import allocate_version_dir, create_shared_dir

OHLCV_COLUMNS = ["open_px", "high_px", "low_px", "close_px", "adj_close_px", "volume"]

BAR_TABLE_SQL = f"""
    WITH counted AS (
        SELECT ticker, bar_date, {", ".join(f"if(isfinite({name}), {name}, NULL) AS {name}" for name in OHLCV_COLUMNS)}
        FROM price_bars WHERE isfinite(price_bars.close_px)
        QUALIFY row_number() OVER (PARTITION BY ticker, bar_date ORDER BY fetched_at DESC, bar_id DESC) = 1
    )
    SELECT ticker, timeframe, date_trunc(unit, bar_date)::DATE AS period_start,
        first(open_px ORDER BY bar_date) AS open_px, max(high_px) AS high_px, min(low_px) AS low_px,
        last(close_px ORDER BY bar_date) AS close_px, last(adj_close_px ORDER BY bar_date) AS adj_close_px,
        sum(volume) AS volume, count(*) AS n_bars, max(bar_date) AS last_bar_date
    FROM counted, (VALUES ('1d', 'day'), ('1wk', 'week'), ('1mo', 'month')) AS timeframes (timeframe, unit)
    GROUP BY ALL
"""


def get_latest_bars(bars: DataFrame) -> DataFrame:
    """Return the most recently fetched bar with a finite close per ticker and day. Non-finite values become null."""
    return (
        bars.withColumns({name: finite_or_null(F.col(name)) for name in OHLCV_COLUMNS})
        .filter(F.col("close_px").isNotNull())
        .groupBy("ticker", "bar_date")
        .agg(F.max(F.struct("fetched_at", "bar_id", *OHLCV_COLUMNS)).alias("latest"))
        .select("ticker", "bar_date", *[f"latest.{name}" for name in OHLCV_COLUMNS])
    )


def resample_bars(daily_bars: DataFrame) -> DataFrame:
    """Aggregate each ticker's bars by day, week (starting Monday) and calendar month, including partial periods."""
    bar_date = F.col("bar_date")
    period_starts = {
        "1d": bar_date,
        "1wk": F.trunc(bar_date, "week"),
        "1mo": F.trunc(bar_date, "month"),
    }
    periods = [
        F.struct(F.lit(timeframe).alias("timeframe"), start.alias("period_start"))
        for timeframe, start in period_starts.items()
    ]
    return (
        daily_bars.select("*", F.inline(F.array(periods)))
        .groupBy("ticker", "timeframe", "period_start")
        .agg(
            F.min_by("open_px", bar_date).alias("open_px"),
            F.max("high_px").alias("high_px"),
            F.min("low_px").alias("low_px"),
            F.max_by("close_px", bar_date).alias("close_px"),
            F.max_by("adj_close_px", bar_date).alias("adj_close_px"),
            F.sum("volume").alias("volume"),
            F.count("*").alias("n_bars"),
            F.max(bar_date).alias("last_bar_date"),
        )
    )


def build_bar_table(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Write and return `bar_table`: daily, weekly and monthly bars for every ticker, using the latest revisions."""
    bar_table = resample_bars(
        get_latest_bars(
            spark.read.schema(PRICE_BARS).parquet(f"{data_dir}/price_bars.parquet")
        )
    )
    version_dir = allocate_version_dir(
        spark, f"{target_dir or create_shared_dir(spark, 'bars')}/bar_table"
    )
    bar_table.sortWithinPartitions("timeframe", "ticker", "period_start").write.parquet(
        version_dir
    )
    return spark.read.schema(bar_table.schema).parquet(version_dir)
