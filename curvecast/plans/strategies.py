"""Plans for the nightly release of forecasts and recommendations, and for backtesting strategies based on them."""

from pyspark.sql import DataFrame, SparkSession

from curvecast.jobs.release import publish_release
from curvecast.jobs.trading import trade_forecasts, trade_pairs
from curvecast.plans.inputs import feed, listed, notices
from curvecast.session import new_scratch_path


def nightly_release_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each listed ticker's recommendations and next-session forecast together, using split-adjusted prices."""
    input_dfs = (reader(spark, data_dir) for reader in (listed, feed, notices))
    return publish_release(*input_dfs, new_scratch_path(spark, "release")).outlook


def forecast_trading_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest daily trading on each ticker's forecasts, tracking equity and drawdown against buy-and-hold."""
    return trade_forecasts(
        feed(spark, data_dir), new_scratch_path(spark, "forecast-trading")
    ).trades


def pair_trading_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each ticker with its nearest neighbor and backtest trading each later divergence until convergence."""
    return trade_pairs(
        feed(spark, data_dir), new_scratch_path(spark, "pair-trading")
    ).trades
