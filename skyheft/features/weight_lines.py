"""Baseline takeoff weight estimate: a linear regression on flown distance for each aircraft type."""

from __future__ import annotations

from pyspark.sql import DataFrame

from skyheft.features.enrichment import with_aircraft_specs
from skyheft.functions.sql import quoted
from skyheft.operators.columns import project
from skyheft.operators.regression import fit_linear_regressions, linear_prediction_expr

REGRESSION_COLUMNS = ("lm_predicted_tow", "lm_predicted_tow_r_squared")


def fit_weight_regressions(
    flights: DataFrame, fit_condition: str = "true"
) -> DataFrame:
    """Fit a linear regression of ``tow`` on ``flown_distance`` for each non-null aircraft type."""
    return fit_linear_regressions(
        flights.filter("aircraft_type IS NOT NULL"),
        ["aircraft_type"],
        "flown_distance",
        "tow",
        fit_condition,
    )


def fit_weight_regressions_on_complete_flights(
    flights: DataFrame, specs: DataFrame
) -> DataFrame:
    """Fit the regressions on flights with no nulls in their own columns or their aircraft specifications."""
    enriched = with_aircraft_specs(flights, specs)
    return fit_weight_regressions(
        enriched,
        " AND ".join(f"{quoted(name)} IS NOT NULL" for name in enriched.columns),
    )


def with_regression_estimate(flights: DataFrame, regressions: DataFrame) -> DataFrame:
    """Add the prediction (``lm_predicted_tow``) and R-squared of the aircraft type's regression."""
    estimate_exprs = dict(
        zip(
            REGRESSION_COLUMNS,
            (linear_prediction_expr("flown_distance"), "r_squared"),
            strict=True,
        )
    )
    return project(
        flights.join(regressions, "aircraft_type", "left"),
        flights.columns,
        estimate_exprs,
    )
