"""Weight predictions from per-type linear regressions, used as a fast baseline for the random forest."""

from __future__ import annotations

from pyspark.sql import DataFrame

from skyheft.features.weight_lines import (
    REGRESSION_COLUMNS,
    fit_weight_regressions,
    with_regression_estimate,
)
from skyheft.functions.sql import literal
from skyheft.modelling.evaluation import regression_metrics
from skyheft.operators.columns import aggregate, with_columns
from skyheft.operators.joins import materialize_lookup
from skyheft.operators.sampling import train_condition

_REGRESSION_COLUMNS = ["aircraft_type", "flown_distance", "tow"]


def line_residuals(flights: DataFrame) -> DataFrame:
    """Return the flights that have a type, distance and weight, with their baseline prediction and residual.

    Both are rounded to 0.01 kg so that ties are not broken by floating-point noise.
    """
    valid_df = flights.dropna(subset=_REGRESSION_COLUMNS)
    scored_df = with_regression_estimate(
        valid_df, materialize_lookup(fit_weight_regressions(valid_df))
    )
    predictions = with_columns(
        scored_df, {"prediction": "round(lm_predicted_tow, 2)"}
    ).drop(*REGRESSION_COLUMNS)
    return with_columns(predictions, {"residual": "round(tow - prediction, 2)"})


def predict_unlabelled(flights: DataFrame) -> DataFrame:
    """Return the flights with a null ``tow``, adding the per-type regression ``prediction`` where available."""
    scored_df = with_regression_estimate(
        flights.filter("tow IS NULL"),
        materialize_lookup(fit_weight_regressions(flights)),
    )
    return with_columns(scored_df, {"prediction": "lm_predicted_tow"}).drop(
        *REGRESSION_COLUMNS
    )


def predict_linear_baseline(
    train_df: DataFrame, test_df: DataFrame, train_mean: float | None
) -> DataFrame:
    """Score each test flight with its type's regression, falling back to the type mean, then the overall mean."""
    type_means = aggregate(train_df, ["aircraft_type"], {"type_mean": "avg(tow)"})
    lookup = materialize_lookup(
        type_means.join(fit_weight_regressions(train_df), "aircraft_type")
    )
    scored_df = with_regression_estimate(test_df, lookup).join(
        lookup.select(*type_means.columns), "aircraft_type", "left"
    )
    prediction_expr = f"coalesce(lm_predicted_tow, type_mean, {literal(train_mean)})"
    return with_columns(scored_df, {"prediction": prediction_expr}).drop(
        *REGRESSION_COLUMNS, "type_mean"
    )


def evaluate_baseline_on_holdout(flights: DataFrame) -> DataFrame:
    """Fit the linear baseline on 80% of the valid flights and return overall metrics on the holdout set."""
    valid_df = flights.dropna(subset=_REGRESSION_COLUMNS)
    is_train = train_condition(valid_df, "flight_id")
    train_df = valid_df.filter(is_train)
    test_df = valid_df.filter(f"NOT {is_train}")
    train_count, train_mean = train_df.selectExpr("count(*)", "avg(tow)").first()
    metrics = regression_metrics(
        predict_linear_baseline(train_df, test_df, train_mean), train_mean
    )
    return metrics.selectExpr(f"{train_count}L AS train_count", "*")
