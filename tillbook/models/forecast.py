"""Forecast each company's daily revenue as its recent level multiplied by day-of-week seasonality."""

from datetime import date
from itertools import product

from pyspark.sql import DataFrame

from tillbook.functions.amounts import coalesce_zero, ratio, total
from tillbook.functions.sql import comma_join, aliased_columns
from tillbook.operators.directory import COMPANY_KEY
from tillbook.schemas import MONEY_TOTAL
from tillbook.storage.scratch import stage

BACKTEST_WEEKS = (1, 2, 3)
PARAM_GRID = {
    # Exponential decay factor: the weight of a week relative to the following week.
    "decay": (0.5, 0.75, 0.95),
    # Number of historical sales at which company and pooled seasonality get equal weight.
    "own_pattern_sales": (30, 300, 3_000),
    # Skew correction, in average receipts: a few large receipts pull mean daily revenue above the median.
    "mean_above_median": (0, 0.5, 1),
}


def forecast_week(active_lines: DataFrame, start_date: date) -> DataFrame:
    """Forecast seven days from ``start_date`` for each company with history, training only on earlier dates.

    ``actual`` and ``baseline`` (revenue one week earlier) are included for evaluation. A small company's
    day-of-week seasonality is mostly noise, so it is shrunk towards the pooled seasonality of all companies.
    Hyperparameters are selected from ``PARAM_GRID`` by lowest absolute error in a backtest over the
    preceding weeks.
    """
    start_expr = f"DATE '{start_date:%Y-%m-%d}'"
    daily_aggs = aliased_columns(
        revenue=total("subtotal"), n_sales="count(DISTINCT idvenda)"
    )
    daily_sales = stage(
        active_lines.groupBy(
            *COMPANY_KEY, *aliased_columns(offset=f"datediff(data, {start_expr})")
        ).agg(*daily_aggs)
    )
    backtests = _forecast_trials(
        daily_sales, list(product(BACKTEST_WEEKS, *PARAM_GRID.values()))
    ).groupBy(*PARAM_GRID)
    best_params = (
        backtests.agg(*aliased_columns(error=total("abs(forecast - actual)")))
        .orderBy("error", *PARAM_GRID)
        .drop("error")
        .first()
    )
    params = best_params or [values[1] for values in PARAM_GRID.values()]
    return _forecast_trials(daily_sales, [(0, *params)]).selectExpr(
        *COMPANY_KEY,
        f"date_add({start_expr}, day) AS sale_date",
        "actual",
        "baseline",
        "forecast",
    )


def _forecast_trials(daily_sales: DataFrame, trials: list[tuple]) -> DataFrame:
    """Compute a one-week forecast for each trial, given as a ``(weeks_back, *hyperparameters)`` tuple."""
    trial_cols = ["weeks_back", *PARAM_GRID]
    trial_structs = comma_join(
        f"struct({comma_join(f'{value}D AS {name}' for name, value in zip(trial_cols, trial))})"
        for trial in trials
    )
    weekday_aggs = aliased_columns(
        actual=total("revenue", where="weeks_ago = 0"),
        baseline=total("revenue", where="weeks_ago = 1"),
        history=total(
            "double(revenue) * pow(decay, weeks_ago - 1)",
            "double",
            where="weeks_ago > 0",
        ),
        takings=total("revenue", where="weeks_ago > 0"),
        n_sales=total("n_sales", "bigint", where="weeks_ago > 0"),
        n_weeks="max(weeks_ago)",
    )
    weekday_stats = (
        daily_sales.selectExpr("*", f"inline(array({trial_structs}))")
        .selectExpr(
            "*",
            "pmod(offset, 7) AS day",
            "-floor(offset / 7) - weeks_back AS weeks_ago",
        )
        .groupBy(*trial_cols, *COMPANY_KEY, "day")
        .agg(*weekday_aggs)
    )
    company_aggs = aliased_columns(
        overall="sum(history)",
        size="sum(n_sales)",
        age="max(n_weeks)",
        ticket=ratio("sum(takings)", "sum(n_sales)"),
    )
    pooled = weekday_stats.groupBy(*trial_cols, "day").agg(
        *aliased_columns(pooled="sum(history)")
    )
    pooled = pooled.selectExpr(
        "*",
        f"sum(pooled) OVER (PARTITION BY {comma_join(trial_cols)}) AS pooled_overall",
    )

    weekly_level = "overall * (1 - decay) / (1 - pow(decay, age))"
    company_share = "coalesce(try_divide(history, overall), 0)"
    pooled_share = "coalesce(try_divide(pooled, pooled_overall), 0)"
    blended_share = f"(size * {company_share} + own_pattern_sales * {pooled_share}) / (size + own_pattern_sales)"
    output_cols = aliased_columns(
        actual=coalesce_zero("actual", MONEY_TOTAL),
        baseline=coalesce_zero("baseline", MONEY_TOTAL),
        forecast=f"round(greatest({weekly_level} * {blended_share} - mean_above_median * ticket, 0D), 2)",
    )
    return (
        weekday_stats.groupBy(*trial_cols, *COMPANY_KEY)
        .agg(*company_aggs)
        .filter("size > 0")
        .selectExpr("*", "explode(sequence(0, 6)) AS day")
        .join(weekday_stats, [*trial_cols, *COMPANY_KEY, "day"], "left")
        .join(pooled, [*trial_cols, "day"], "left")
        .select(*trial_cols, *COMPANY_KEY, "day", *output_cols)
    )
