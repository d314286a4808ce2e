"""Monthly revenue forecast for seasonality planning.

Revenue is summed per calendar month on the cluster; what remains is one row per
month, so the model is small whatever the data size. The history is every month
with sales; only the two dates that stand for an unknown one are left out.

The model is additive - mean level, linear trend, month-of-year effect - with
both refinements earning their place from the data:

* the trend is kept only when its slope is at least two standard errors from 0;
* each month's effect is shrunk toward zero by its empirical-Bayes reliability
  tau^2 / (tau^2 + sigma^2 / n_m), where sigma^2 is the year-to-year variance of
  one calendar month and tau^2 the spread of the true month effects beyond that
  noise. Strong, stable seasonality passes through; noise does not.

Each forecast carries a 95% band, plus or minus 1.96 standard deviations of the
history's residuals around the fitted model.

All estimates are aggregations and joins over the monthly rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators.marts import monthly_revenue
from salesmart.schemas import PLACEHOLDER_DATES


def history(wide: DataFrame) -> DataFrame:
    """Monthly revenue of all months with sales; months in between may be missing.

    Sales of an unknown date, stored as one of ``PLACEHOLDER_DATES``, belong to no month.
    """
    dated = wide.where(~F.col("sale_date").isin(*PLACEHOLDER_DATES))
    return monthly_revenue(dated).where(F.col("total_revenue").isNotNull())


def fit_and_forecast(hist: DataFrame, horizon: int = 12) -> DataFrame:
    """Fit the shrunk additive model on ``hist`` and forecast ``horizon`` months after it."""
    y = F.col("total_revenue").cast("double")
    base = hist.select("month_index", "month", y.alias("y"))
    # Every frame below holds at most one row per month (or one row), so the
    # broadcasts are bounded by the length of the history, not by the sales.
    # Slope within calendar months (month fixed effects), so a seasonal pattern
    # that happens to rise or fall through the year does not pass for a trend.
    per_month = base.groupBy("month").agg(F.avg("month_index").alias("_tm"),
                                          F.avg("y").alias("_ym"))
    centred = base.join(F.broadcast(per_month), "month").select(
        "month_index", "y", (F.col("month_index") - F.col("_tm")).alias("_dt"),
        (F.col("y") - F.col("_ym")).alias("_dy"))
    stats = centred.agg(
        F.count(F.lit(1)).alias("n"), F.avg("month_index").alias("t_mean"),
        F.sum(F.col("_dt") * F.col("_dy")).alias("_sxy"),
        F.sum(F.col("_dt") * F.col("_dt")).alias("_sxx"),
        F.min("month_index").alias("start"), F.max("month_index").alias("end"))
    stats = stats.crossJoin(per_month.agg(F.count(F.lit(1)).alias("_groups"))).withColumn(
        "slope", F.try_divide(F.col("_sxy"), F.col("_sxx")))
    resid = centred.crossJoin(F.broadcast(stats.select("slope"))).agg(
        F.sum((F.col("_dy") - F.coalesce(F.col("slope"), F.lit(0.0)) * F.col("_dt")) ** 2)
        .alias("_sse"))
    stats = stats.crossJoin(resid).withColumn(
        "_slope_se", F.sqrt(F.try_divide(
            F.try_divide(F.col("_sse"), F.col("n") - F.col("_groups") - 1), F.col("_sxx"))))
    keep_trend = F.col("slope").isNotNull() & (
        ((F.col("_slope_se") == 0) & (F.col("slope") != 0))
        | (F.abs(F.col("slope")) >= 2 * F.col("_slope_se")))
    stats = stats.withColumn("trend", F.when(keep_trend, F.col("slope")).otherwise(F.lit(0.0)))
    level = base.crossJoin(F.broadcast(stats.select("t_mean", "trend"))).agg(
        F.avg(F.col("y") - F.col("trend") * (F.col("month_index") - F.col("t_mean")))
        .alias("level"))
    stats = stats.crossJoin(level)

    detrended = base.crossJoin(F.broadcast(stats.select("t_mean", "trend", "level"))).withColumn(
        "_d", F.col("y") - F.col("trend") * (F.col("month_index") - F.col("t_mean"))
        - F.col("level"))
    by_month = detrended.groupBy("month").agg(
        F.avg("_d").alias("effect"), F.count(F.lit(1)).alias("n_m"),
        F.var_samp("_d").alias("_within"))
    spread = by_month.agg(
        F.coalesce(F.avg("_within"), F.lit(0.0)).alias("sigma2"),
        F.coalesce(F.var_samp("effect"), F.lit(0.0)).alias("_between"),
        F.avg("n_m").alias("_n_avg"))
    noise_of_means = F.coalesce(F.try_divide(F.col("sigma2"), F.col("_n_avg")), F.lit(0.0))
    spread = spread.withColumn(
        "tau2", F.greatest(F.lit(0.0), F.col("_between") - noise_of_means))
    weight = F.coalesce(F.try_divide(
        F.col("tau2"), F.col("tau2") + F.try_divide(F.col("sigma2"), F.col("n_m"))),
        F.when(F.col("sigma2") == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
    season = by_month.crossJoin(F.broadcast(spread)).select(
        "month", (F.col("effect") * weight).alias("seasonal"))
    # Spread of what the model leaves unexplained, for the prediction band.
    fitted_months = detrended.join(F.broadcast(season), "month", "left")
    noise = fitted_months.agg(
        F.coalesce(F.stddev_samp(F.col("_d") - F.coalesce(F.col("seasonal"), F.lit(0.0))),
                   F.lit(0.0)).alias("_sigma"))

    future = (stats.crossJoin(noise)
              .select(F.explode(F.sequence(F.col("end") + 1, F.col("end") + horizon))
                      .alias("month_index"), "t_mean", "trend", "level", "n", "_sigma")
              .withColumn("year", (F.col("month_index") / 12).cast("int"))
              .withColumn("month", (F.col("month_index") % 12 + 1).cast("int")))
    point = (F.col("level") + F.col("trend") * (F.col("month_index") - F.col("t_mean"))
             + F.coalesce(F.col("seasonal"), F.lit(0.0)))
    band = F.lit(1.96) * F.col("_sigma")
    return (future.join(F.broadcast(season), "month", "left")
            .select("year", "month", point.alias("forecast_revenue"),
                    (point - band).alias("forecast_low"), (point + band).alias("forecast_high"),
                    F.col("n").cast("bigint").alias("history_months"))
            .orderBy("year", "month"))


def monthly_revenue_forecast(wide: DataFrame, horizon: int = 12) -> DataFrame:
    """Revenue forecast for the twelve months after the sales history.

    The monthly history (one row per month) is checkpointed once, so the many
    small estimates of the model read it instead of re-aggregating the sales.
    """
    return fit_and_forecast(history(wide).checkpoint(), horizon)
