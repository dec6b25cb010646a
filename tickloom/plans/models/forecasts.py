"""Next-day volatility and closing price forecasts.

Both models are trained on days before a cutoff and evaluated on days on or after it. Each forecast
uses only the asset's earlier closes.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    exp,
    greatest,
    isnull,
    last,
    least,
    lit,
    log,
    sqrt,
    zeroifnull,
)

from tickloom.defaults import TRAINING_CUTOFF
from tickloom.functions.numbers import ratio
from tickloom.plans.models.fitting import (
    estimate_binned_quantile,
    write_model_outputs,
    fit_linear,
)
from tickloom.plans.quotes import closes_of, with_daily_return
from tickloom.sources.datasets import stored_quotes
from tickloom.sources.workspace import checkpoint_rows, resolve_work_folder

# Larger moves and errors come from bad prices and must not distort the fit or its evaluation.
_MAX_MOVE = 0.25
_MIN_SCALE = 1e-4
_RECENT_RETURNS = 5
# Ratio of the 80th percentile to the median of a half-normal distribution.
_NORMAL_SPREAD = 1.9


def _preceding_window(start_offset: int) -> WindowSpec:
    return Window.partitionBy("id").orderBy("day").rowsBetween(start_offset, -1)


def predict_moves(closes: DataFrame, cutoff: date) -> DataFrame:
    """Compute `actual_move`, `predicted_move` and the baseline `last_move` per close with a return.

    The move (absolute daily return) is regressed on the asset's long-run and recent averages, as in
    Corsi's HAR model (2009). The fit uses a square-root transform, which brings the mean close to
    the median, the optimal prediction under absolute error.
    """
    sqrt_move = sqrt(least("actual_move", lit(_MAX_MOVE)))
    history = checkpoint_rows(
        with_daily_return(closes)
        .filter("daily_return IS NOT NULL")
        .withColumn("actual_move", F.abs("daily_return"))
        .withColumns(
            {
                "long_run": avg(sqrt_move).over(
                    _preceding_window(Window.unboundedPreceding)
                ),
                "recent": avg(sqrt_move).over(_preceding_window(-_RECENT_RETURNS)),
                "last_move": zeroifnull(
                    last("actual_move").over(_preceding_window(-1))
                ),
            }
        )
    )
    is_cold_start = isnull("long_run").cast("double")
    features = [zeroifnull("long_run"), zeroifnull("recent"), is_cold_start]
    train_df = history.filter(col("day") < cutoff)
    fitted = fit_linear(train_df, features, sqrt_move, prior=[0.7, 0.3, 0.15])
    return history.withColumn("predicted_move", F.pow(greatest(fitted, lit(0.0)), 2))


def predict_closes(closes: DataFrame, cutoff: date, coverage: float = 0.8) -> DataFrame:
    """Forecast closes on or after the cutoff, with a prediction interval targeting `coverage`.

    The point forecast is the previous close. The interval is the predicted move scaled by a
    multiplier calibrated to reach that coverage on the training set.
    """
    moves = predict_moves(closes, cutoff)
    scale = least(col("predicted_move") + _MIN_SCALE, lit(_MAX_MOVE))
    scaled_error = F.abs(log(ratio("priceUsd", "previous_close"))) / scale
    multiplier = estimate_binned_quantile(
        moves.filter(col("day") < cutoff), scaled_error, coverage, _NORMAL_SPREAD
    )

    forecast = col("previous_close").cast("double")
    bound_ratio = exp(least(multiplier * scale, lit(100.0)))
    return moves.filter(col("day") >= cutoff).select(
        "id",
        "day",
        "previous_close",
        col("priceUsd").alias("actual_close"),
        forecast.alias("forecast"),
        (forecast / bound_ratio).alias("lower_bound"),
        (forecast * bound_ratio).alias("upper_bound"),
    )


def _clipped_mae(prediction_col: str) -> Column:
    return avg(least(F.abs(col(prediction_col) - col("actual_move")), lit(_MAX_MOVE)))


def volatility_forecast(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = TRAINING_CUTOFF,
    work_dir: str | None = None,
) -> DataFrame:
    """Forecast each asset's next-day absolute return.

    Returns one row per asset and day on or after `cutoff`, with the actual and predicted values.
    The clipped mean absolute errors of the model and of a baseline that repeats the last move are
    logged and written to `evaluation` in the work folder.
    """
    moves = predict_moves(closes_of(stored_quotes(spark, data_dir)), cutoff)
    holdout_df = moves.filter(col("day") >= cutoff).select(
        "id", "day", "actual_move", "predicted_move", "last_move"
    )
    metrics = {
        "model_error": _clipped_mae("predicted_move"),
        "baseline_error": _clipped_mae("last_move"),
    }
    output_dir = resolve_work_folder(spark, "volatility_forecast", work_dir)
    return write_model_outputs(holdout_df, metrics, output_dir).drop("last_move")


def price_forecast(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = TRAINING_CUTOFF,
    work_dir: str | None = None,
) -> DataFrame:
    """Forecast each asset's next daily close with an 80% prediction interval.

    Returns one row per close on or after `cutoff` that has a close on the previous day. The
    observed interval coverage is logged and written to `evaluation` in the work folder.
    """
    forecasts = predict_closes(closes_of(stored_quotes(spark, data_dir)), cutoff)
    is_covered = col("actual_close").between(col("lower_bound"), col("upper_bound"))
    metrics = {"coverage": avg(is_covered.cast("double"))}
    return write_model_outputs(
        forecasts, metrics, resolve_work_folder(spark, "price_forecast", work_dir)
    )
