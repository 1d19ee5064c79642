"""Regression models for the effect of temperature on visit counts and length of stay."""

import math
from collections.abc import Callable
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from visitmart.functions.codes import (
    BUSINESS,
    MAX_AGE,
    PLEASURE,
    STUDENT,
    VISA_CATEGORIES,
)
from visitmart.models.cells import collect_aggregates
from visitmart.operators.dimensions import STATE_MONTH_KEY, month_temperatures
from visitmart.operators.visits import PERIOD_KEY, STATE_PERIOD_KEY
from visitmart.session import create_scratch_folder
from visitmart.sources.schemas import DOUBLE, INT, LONG, TEXT, schema_of
from visitmart.sources.tables import create_small_df, overwrite_table

SEGMENTS = ("all", "F", "M")
TERMS = ("intercept", "temperature", "age", "business", "student")
# L2 penalty weight for each term. The intercept is not penalised.
PENALTY = np.array([0.0, 1.0, 1.0, 1.0, 1.0])

# Maps coefficients to (loss, gradient, Hessian).
Loss = Callable[[np.ndarray], tuple[float, np.ndarray, np.ndarray]]


def fit_temperature_effect(visits: DataFrame, temperature: DataFrame) -> DataFrame:
    """Estimate the change in ln(visits) per degree, overall and separately for women and men.

    Fits a least-squares panel regression with state and month fixed effects, so that neither state size
    nor national seasonality confounds the temperature effect. The slope is null if the fixed effects
    explain all variation in temperature.

    Both fixed effects are partialled out of temperature, and ln(visits) is regressed on the residual
    (Frisch-Waugh). The observations stay in Spark; each pass collects only one sum per segment and month.
    """
    spark = visits.sparkSession
    keys = ["segment", "period"]
    counts = [
        F.count("*"),
        *(F.count_if(F.col("gender") == code) for code in SEGMENTS[1:]),
    ]
    panel = overwrite_table(
        visits.groupBy(*STATE_PERIOD_KEY)
        .agg(F.array(*counts).alias("counts"))
        .join(_non_null_temperatures(temperature), STATE_MONTH_KEY)
        .withColumn("period", F.concat_ws("-", *PERIOD_KEY))
        .select(
            "state",
            "period",
            "temperature",
            F.posexplode("counts").alias("segment", "visits"),
        )
        .filter(F.col("visits") > 0),
        f"{create_scratch_folder(spark, 'model')}/panel.parquet",
    )
    periods = collect_aggregates(
        panel.withColumn("deviation", _demean_by_state(F.col("temperature")))
        .groupBy(*keys)
        .agg(F.count("*").alias("states"), F.sum("deviation").alias("deviation"))
    )

    def with_effects(effects: np.ndarray) -> DataFrame:
        rows = zip(periods.segment.tolist(), periods.period, effects.tolist())
        return panel.join(
            create_small_df(
                spark, rows, schema_of(segment=INT, period=TEXT, effect=DOUBLE)
            ),
            keys,
        )

    def apply_normal_matrix(effects: np.ndarray) -> np.ndarray:
        demeaned = with_effects(effects).withColumn(
            "effect", _demean_by_state(F.col("effect"))
        )
        return collect_aggregates(
            demeaned.groupBy(*keys).agg(F.sum("effect").alias("total"))
        ).total.to_numpy()

    effects = _solve_conjugate_gradient(
        apply_normal_matrix, periods.deviation.to_numpy(), periods.states.to_numpy()
    )
    x = F.col("x")
    y = F.col("y")
    degrees = F.col("temperature")
    slope = F.when(
        F.sum(x * x) > 1e-18 * F.sum(degrees * degrees), F.sum(x * y) / F.sum(x * x)
    )
    fitted = (
        with_effects(effects)
        .withColumns(
            {
                "x": _demean_by_state(degrees - F.col("effect")),
                "y": _demean_by_state(F.ln("visits")),
            }
        )
        .groupBy("segment")
        .agg(F.struct(F.count("*"), slope))
    )
    fits_by_segment = dict(fitted.collect())
    result_rows = [
        (segment, *fits_by_segment.get(index, (0, None)))
        for index, segment in enumerate(SEGMENTS)
    ]
    return create_small_df(
        spark, result_rows, schema_of(segment=TEXT, observations=LONG, slope=DOUBLE)
    )


def _demean_by_state(value: Column) -> Column:
    return value - F.avg(value).over(Window.partitionBy("segment", "state"))


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray, diagonal: np.ndarray
) -> np.ndarray:
    """Solve the positive semidefinite system ``matvec(x) = rhs``, preconditioned by its approximate ``diagonal``."""
    solution = np.zeros(len(rhs))
    residual = rhs
    direction = rhs / diagonal
    for _ in range(10 * len(rhs) + 1):
        if np.abs(residual / diagonal).max(initial=0) < 1e-11:
            return solution
        product = matvec(direction)
        residual_norm_sq = residual @ (residual / diagonal)
        step = residual_norm_sq / (direction @ product)
        solution = solution + step * direction
        residual = residual - step * product
        direction = (
            residual / diagonal
            + direction * (residual @ (residual / diagonal)) / residual_norm_sq
        )
    raise ArithmeticError("the effects of the months did not converge")


def fit_long_stay_regression(
    visits: DataFrame, temperature: DataFrame, long_stay_days: int = 30
) -> DataFrame:
    """Fit a ridge logistic regression of staying longer than ``long_stay_days`` on temperature, age and visa.

    Coefficients are changes in log odds per degree, per year of age, and relative to a pleasure visa. Visits
    with invalid values are excluded. The coefficients are null unless both outcomes occur.
    """
    visa = F.col("visa_code")
    is_valid = (
        (F.col("stayed_days") >= 0)
        & F.col("age").between(0, MAX_AGE)
        & visa.isin(*VISA_CATEGORIES)
    )
    cells = overwrite_table(
        visits.filter(is_valid)
        .groupBy(*STATE_MONTH_KEY, "age", "visa_code")
        .agg(
            F.count("*").alias("visits"),
            F.count_if(F.col("stayed_days") > long_stay_days).alias("long_stays"),
        )
        .join(_non_null_temperatures(temperature), STATE_MONTH_KEY)
        .withColumns(
            {
                "intercept": F.lit(1),
                "business": visa == BUSINESS,
                "student": visa == STUDENT,
            }
        )
        .select(
            "visa_code",
            "visits",
            "long_stays",
            *(F.col(term).cast("double") for term in TERMS),
        ),
        f"{create_scratch_folder(visits.sparkSession, 'model')}/cells.parquet",
    )
    visa_counts = (
        cells.groupBy("visa_code")
        .sum("visits", "long_stays")
        .take(len(VISA_CATEGORIES))
    )
    total, long_stays = (sum(row[column] for row in visa_counts) for column in (1, 2))
    if 0 < long_stays < total:
        coefficients = _minimise_newton(
            _ridge_logistic_loss(cells), _initial_coefficients(visa_counts)
        ).tolist()
    else:
        coefficients = [None] * len(TERMS)
    rows = [
        (term, coefficient, total) for term, coefficient in zip(TERMS, coefficients)
    ]
    return create_small_df(
        visits.sparkSession,
        rows,
        schema_of(term=TEXT, coefficient=DOUBLE, observations=LONG),
    )


def _initial_coefficients(visa_counts: list[Row]) -> np.ndarray:
    """Initialise the coefficients from each visa's smoothed log odds. This warm start saves several iterations."""
    log_odds = {
        code: math.log((long_stays + 1) / (count - long_stays + 1))
        for code, count, long_stays in visa_counts
    }
    base = log_odds.get(PLEASURE, 0.0)
    return np.array(
        [
            base,
            0.0,
            0.0,
            log_odds.get(BUSINESS, base) - base,
            log_odds.get(STUDENT, base) - base,
        ]
    )


def _minimise_newton(
    loss_fn: Loss, initial_guess: np.ndarray, max_iterations: int = 200
) -> np.ndarray:
    """Run Newton's method with step halving. It reaches full precision in about five passes; L-BFGS needs dozens."""
    best = initial_guess
    best_loss = math.inf
    step = np.zeros(len(initial_guess))
    for _ in range(max_iterations):
        loss, gradient, hessian = loss_fn(best + step)
        if loss > best_loss * (1 + 1e-12):
            step /= 2
            continue
        best = best + step
        best_loss = loss
        step = -np.linalg.solve(hessian, gradient)
        if np.abs(step).max() < 1e-6:
            return best + step
    raise ArithmeticError(f"the fit did not converge in {max_iterations} passes")


def _ridge_logistic_loss(cells: DataFrame) -> Loss:
    """Build the L2-penalised logistic loss function over weighted cells. Each evaluation runs one aggregation."""
    log_odds = F.col("log_odds")
    probability = 1 / (1 + F.exp(-F.col("log_odds")))
    visits = F.col("visits")
    long_stays = F.col("long_stays")
    terms = [F.col(term) for term in TERMS]
    num_terms = len(TERMS)
    # Numerically stable form of ln(1 + e^z), which avoids overflow for large z.
    softplus = F.greatest(log_odds, F.lit(0.0)) + F.log1p(F.exp(-F.abs(log_odds)))
    per_cell = {
        "loss": visits * softplus - long_stays * log_odds,
        "error": visits * probability - long_stays,
        "curvature": visits * probability * (1 - probability),
    }
    aggregations = [
        F.sum("loss"),
        *(F.sum(F.col("error") * term) for term in terms),
        *(
            F.sum(F.col("curvature") * term_i * term_j)
            for term_i, term_j in combinations_with_replacement(terms, 2)
        ),
    ]

    def evaluate_loss(coefficients: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        scored = cells.withColumn(
            "log_odds",
            sum(term * value for term, value in zip(terms, coefficients.tolist())),
        )
        loss, *sums = scored.withColumns(per_cell).agg(*aggregations).first()
        hessian_upper = np.zeros((num_terms, num_terms))
        hessian_upper[np.triu_indices(num_terms)] = sums[num_terms:]
        return (
            loss + PENALTY @ coefficients**2 / 2,
            np.array(sums[:num_terms]) + PENALTY * coefficients,
            hessian_upper + np.triu(hessian_upper, 1).T + np.diag(PENALTY),
        )

    return evaluate_loss


def _non_null_temperatures(temperature: DataFrame) -> DataFrame:
    return (
        month_temperatures(temperature)
        .filter(F.col("temperature").isNotNull())
        .drop("readings")
    )
