"""Models of electricity use and vehicle ownership as functions of income."""

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    expr,
    floor,
    least,
    lit,
    log1p,
    regr_intercept,
    regr_slope,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from yearloom.analysis.demand import join_vehicle_stock
from yearloom.operators.reshape import pivot
from yearloom.operators.selection import filter_regional
from yearloom.products.income import PERSONS_PER_UNIT
from yearloom.session import register_pickle_by_value
from yearloom.sources.scratch import stage
from yearloom.sources.tables import read_table
from yearloom.vocabulary import ELECTRICITY, GDP, RUN_REGION_YEAR_KEY, POPULATION

register_pickle_by_value(__name__)

ELECTRICITY_UNITS = ("EJ/yr", "EJ/a")

# Log values whose range is at most this are treated as constant.
MIN_SPAN = 1e-6

# Plausible bounds for the ownership curve parameters.
SATURATION_RANGE = (0.01, 2.0)
ALPHA_RANGE = (0.1, 20.0)
BETA_RANGE = (0.001, 1.0)

# Every plausible curve is flat beyond this income. With a bin width of 0.1%, each region has under 12,000 bins.
_SATURATION_INCOME = 1e5
_BINS_PER_LOG_UNIT = 1000


def fit_income_elasticities(observations: DataFrame, min_points: int = 5) -> DataFrame:
    """Fit a least-squares regression of log electricity per capita on log income per capita, per model and region."""
    has_valid_unit = (col("variable") != ELECTRICITY) | col("unit").isin(
        *ELECTRICITY_UNITS
    )
    columns = {"gdp": GDP, "people": POPULATION, "power": ELECTRICITY}
    points = (
        pivot(
            filter_regional(observations).where(has_valid_unit),
            RUN_REGION_YEAR_KEY,
            "variable",
            columns,
        )
        .where("gdp > 0 AND people > 0 AND power > 0")
        .selectExpr(
            "model", "region", "ln(gdp / people) AS x", "ln(power / people) AS y"
        )
    )
    x_varies, y_varies = (F.max(axis) - F.min(axis) > MIN_SPAN for axis in "xy")
    r2 = try_divide(covar_pop("x", "y") ** 2, var_pop("x") * var_pop("y"))
    return (
        points.groupBy("model", "region")
        .agg(
            count("*").alias("points"),
            regr_slope("y", "x").alias("elasticity"),
            regr_intercept("y", "x").alias("intercept"),
            when(y_varies, r2).alias("r2"),
            x_varies.alias("x_varies"),
        )
        .where((col("points") >= min_points) & col("x_varies"))
        .drop("x_varies")
    )


def compute_ownership_points(
    observations: DataFrame, vehicle_stock: DataFrame
) -> DataFrame:
    """Return ``region``, ``income`` (thousands of dollars per capita) and ``ownership`` (vehicles per capita)."""
    wide_df = pivot(
        filter_regional(observations),
        RUN_REGION_YEAR_KEY,
        "variable",
        {"gdp": GDP, "people": POPULATION},
    )
    return join_vehicle_stock(
        wide_df.where("gdp > 0 AND people > 0"), vehicle_stock
    ).select(
        "region",
        (col("gdp") / col("people")).alias("income"),
        (col("vehicle") / (col("people") * PERSONS_PER_UNIT)).alias("ownership"),
    )


def fit_ownership_curves(points: DataFrame, min_points: int = 10) -> DataFrame:
    """Fit the Gompertz curve ``saturation * exp(-alpha * exp(-beta * income))`` per region by least squares.

    Each region holds a tenth of all points, too many for one task. Spark aggregates them into narrow income
    bins and the curve is fitted to the bin means. The ``rmse`` is then computed over the original points.
    """
    points = stage(points)
    income = least("income", lit(_SATURATION_INCOME))
    curves = (
        points.groupBy("region", floor(log1p(income) * _BINS_PER_LOG_UNIT).alias("bin"))
        .agg(
            count("*").alias("points"),
            avg(income).alias("income"),
            avg("ownership").alias("ownership"),
        )
        .groupBy("region")
        .applyInPandas(
            _fit_region, "region string, saturation double, alpha double, beta double"
        )
    )
    residual = expr("saturation * exp(-alpha * exp(-beta * income)) - ownership")
    return (
        points.join(stage(curves), "region")
        .groupBy("region", "saturation", "alpha", "beta")
        .agg(count("*").alias("points"), sqrt(avg(residual * residual)).alias("rmse"))
        .where(col("points") >= min_points)
        .select("region", "points", "saturation", "alpha", "beta", "rmse")
    )


def _fit_region(bins: pd.DataFrame) -> pd.DataFrame:
    """Optimise log alpha and log beta from the best grid search points, solving for saturation in closed form."""
    bins = bins.sort_values("bin")
    income = bins["income"].to_numpy()
    weight = np.sqrt(bins["points"].to_numpy())
    target = weight * bins["ownership"].to_numpy()
    lower, upper = np.log([ALPHA_RANGE, BETA_RANGE]).T

    def fit_saturation(log_params: np.ndarray) -> tuple[float, np.ndarray]:
        shape = weight * np.exp(-np.exp(log_params[0] - np.exp(log_params[1]) * income))
        saturation = np.clip(
            (shape * target).sum() / (shape * shape).sum(), *SATURATION_RANGE
        )
        return saturation, saturation * shape - target

    def residual_fn(log_params: np.ndarray) -> np.ndarray:
        return fit_saturation(log_params)[1]

    def loss_fn(log_params: np.ndarray) -> float:
        return np.square(residual_fn(log_params)).sum()

    grid = np.stack(np.meshgrid(*np.linspace(lower, upper, 20).T), axis=-1).reshape(
        -1, 2
    )
    log_params = min(
        (
            _levenberg_marquardt(residual_fn, x0, lower, upper)
            for x0 in sorted(grid, key=loss_fn)[:4]
        ),
        key=loss_fn,
    )
    alpha, beta = np.clip(np.exp(log_params), *zip(ALPHA_RANGE, BETA_RANGE))
    return (
        bins[["region"]]
        .head(1)
        .assign(saturation=fit_saturation(log_params)[0], alpha=alpha, beta=beta)
    )


def _levenberg_marquardt(
    residual_fn: Callable[[np.ndarray], np.ndarray],
    x0: np.ndarray,
    lower: np.ndarray,
    upper: np.ndarray,
) -> np.ndarray:
    """Run box-constrained Levenberg-Marquardt, holding a parameter fixed while its bound is active."""
    x, residuals, damping, diff_step = x0, residual_fn(x0), 1e-3, 1e-7
    for _ in range(200):
        jacobian_t = np.array(
            [
                (residual_fn(x + diff_step * axis) - residuals) / diff_step
                for axis in np.eye(len(x))
            ]
        )
        gradient = jacobian_t @ residuals
        jacobian_t[
            ((x <= lower) & (gradient > 0)) | ((x >= upper) & (gradient < 0))
        ] = 0
        normal_matrix = jacobian_t @ jacobian_t.T
        step = (
            np.linalg.pinv(
                normal_matrix + damping * np.trace(normal_matrix) * np.eye(len(x))
            )
            @ jacobian_t
            @ residuals
        )
        trial_x = np.clip(x - step, lower, upper)
        if np.abs(trial_x - x).max() < 1e-9:
            break
        trial_residuals = residual_fn(trial_x)
        if np.square(trial_residuals).sum() < np.square(residuals).sum():
            x, residuals, damping = trial_x, trial_residuals, damping / 5
        else:
            damping *= 10
    return x


def electricity_income_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the income elasticity of per-capita electricity supply for each model and region."""
    return fit_income_elasticities(read_table(spark, data_dir, "observations"))


def vehicle_ownership_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each region's saturation curve of vehicles per capita on income, to validate or extend the vehicle stock."""
    observations = read_table(spark, data_dir, "observations")
    return fit_ownership_curves(
        compute_ownership_points(
            observations, read_table(spark, data_dir, "vehicle_stock")
        )
    )
