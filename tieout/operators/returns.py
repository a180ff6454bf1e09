"""Independent checks on reported returns, computed from a clean NAV history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tieout.functions.numbers import or_zero, within_tolerance
from tieout.operators.joins import lookup
from tieout.operators.median import exact_median
from tieout.operators.nav_comparison import COMPARISON_KEY, VERSION_TOLERANCE_EXCEPTIONS
from tieout.operators.nav_history import ENTITY_KEY_COLUMNS
from tieout.storage.scratch import materialize

# Search interval for the annual rate. This many bisection iterations leave an error of about 1e-9.
_LOWEST_RATE, _HIGHEST_RATE = -0.99, 10.0
_BISECTION_ITERATIONS = 32


def compute_linked_return_gap(
    nav_history: DataFrame, base: str, target: str
) -> DataFrame:
    """Compute each entity's compounded growth in two environments and the first date their returns diverge."""

    def total_return_for(environment: str) -> Column:
        return F.max(F.when(F.col("environment") == environment, F.col("total_return")))

    date_window = Window.partitionBy("entity_key", "entity_level").orderBy("nav_date")
    cumulative_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    returns_match = within_tolerance(
        F.col("target") - F.col("base"), VERSION_TOLERANCE_EXCEPTIONS["total_return"]
    )
    return (
        nav_history.where(F.col("environment").isin(base, target))
        .groupBy(*COMPARISON_KEY)
        .agg(
            total_return_for(base).alias("base"),
            total_return_for(target).alias("target"),
        )
        .where("base is not null and target is not null")
        .select(
            *COMPARISON_KEY,
            F.row_number().over(cumulative_window).alias("months"),
            F.product(1 + F.col("base")).over(cumulative_window).alias("growth_base"),
            F.product(1 + F.col("target"))
            .over(cumulative_window)
            .alias("growth_target"),
            F.min(F.when(~returns_match, F.col("nav_date")))
            .over(cumulative_window)
            .alias("diverged_on"),
        )
    )


def compute_money_weighted_return(nav_history: DataFrame) -> DataFrame:
    """Solve for the annual rate (IRR) at which each entity's opening value and deposits grow to its closing value.

    Each entity's history (one row per date) is collected into an array once. The bisection then runs
    within that row, so its iterations need no further shuffles.
    """
    first = F.element_at("history", 1)
    last = F.element_at("history", -1)

    def to_cash_flow(month: Column, index: Column) -> Column:
        amount = F.when(index == 0, month["market_value_eop"]).otherwise(
            or_zero(month["net_deposits"])
        )
        return F.struct(
            amount.alias("amount"),
            (F.datediff(last["nav_date"], month["nav_date"]) / 365).alias("years"),
        )

    def residual_sign(rate: Column) -> Column:
        def add_future_value(acc: Column, flow: Column) -> Column:
            return acc + flow["amount"] * F.pow(1 + rate, flow["years"])

        return F.signum(
            F.aggregate("payments", F.lit(0.0), add_future_value)
            - F.col("closing_value")
        )

    def bisect_step(low: Column, step: Column) -> Column:
        return F.when(
            residual_sign(low + step) == F.col("sign_at_lowest"), low + step
        ).otherwise(low)

    steps = F.lit(
        [
            (_HIGHEST_RATE - _LOWEST_RATE) / 2**i
            for i in range(1, _BISECTION_ITERATIONS + 1)
        ]
    )
    changes_sign = (
        F.col("sign_at_lowest") * residual_sign(F.lit(_HIGHEST_RATE))
    ).eqNullSafe(-1.0)
    return (
        nav_history.groupBy(*ENTITY_KEY_COLUMNS)
        .agg(
            F.sort_array(
                F.collect_list(F.struct("nav_date", "market_value_eop", "net_deposits"))
            ).alias("history")
        )
        .where(F.size("history") >= 2)
        .select(
            *ENTITY_KEY_COLUMNS,
            first["nav_date"].alias("first_date"),
            last["nav_date"].alias("last_date"),
            last["market_value_eop"].alias("closing_value"),
            F.filter(
                F.transform("history", to_cash_flow),
                lambda flow: ~flow["amount"].eqNullSafe(0.0),
            ).alias("payments"),
        )
        .withColumn("sign_at_lowest", residual_sign(F.lit(_LOWEST_RATE)))
        .withColumn("solved", changes_sign)
        .withColumn(
            "annual_rate",
            F.when(
                F.col("solved"), F.aggregate(steps, F.lit(_LOWEST_RATE), bisect_step)
            ),
        )
        .select(*ENTITY_KEY_COLUMNS, "first_date", "last_date", "solved", "annual_rate")
    )


def find_return_outliers(
    account_history: DataFrame, min_months: int = 6, max_residual: float = 0.10
) -> DataFrame:
    """Regress each account's returns on the median of all accounts and flag residuals beyond ``max_residual``.

    ``account_history`` is the clean NAV history for a single environment and entity level.
    """
    returns = materialize(
        account_history.select("entity_key", "nav_date", "total_return").where(
            "total_return is not null"
        )
    )
    peer_medians = exact_median(
        returns, ["nav_date"], "total_return"
    ).withColumnRenamed("median", "peer")
    window = Window.partitionBy("entity_key")
    is_fittable = (F.count("*").over(window) >= min_months) & (
        F.min("peer").over(window) < F.max("peer").over(window)
    )
    expected = F.col("alpha") + F.col("beta") * F.col("peer")
    return (
        lookup(returns, peer_medians, ["nav_date"], "inner")
        .withColumns(
            {
                "alpha": F.regr_intercept("total_return", "peer").over(window),
                "beta": F.regr_slope("total_return", "peer").over(window),
                "is_fittable": is_fittable,
            }
        )
        .where("is_fittable")
        .select(
            *returns.columns,
            "alpha",
            "beta",
            expected.alias("expected_return"),
            (F.abs(F.col("total_return") - expected) > max_residual).alias(
                "is_outlier"
            ),
        )
    )
