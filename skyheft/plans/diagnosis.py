"""Residual diagnostics for a saved model, computed on its holdout set."""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame

from skyheft.features.interactions import with_interactions
from skyheft.modelling import evaluation
from skyheft.plans.training import SavedModel
from skyheft.session import run_concurrently
from skyheft.sources.files import Folder
from skyheft.sources.outputs import Output, write_parquet

REPORTS = {
    "errors_by_slice": partial(
        evaluation.error_by_slice, slices=evaluation.ALL_SLICES, ordered=True
    ),
    "worst_residuals": evaluation.worst_residuals,
    "residual_histogram": evaluation.residual_histogram,
    "residuals_by_fitted": evaluation.residuals_by_fitted,
    "residuals_by_day": evaluation.residuals_by_day,
    "residual_normal_quantiles": evaluation.residual_normal_quantiles,
    "residual_box_stats": evaluation.residual_box_stats,
}

_RESIDUAL_COLUMNS = (
    "flight_id",
    "flight_date",
    "flown_distance",
    "tow",
    "prediction",
    "residual",
)


def diagnose_model(
    model: SavedModel, output: Folder, report_names: Iterable[str] = REPORTS
) -> dict[str, DataFrame]:
    """Score the holdout flights, then write and return their ``residuals`` and the requested reports."""
    scored_df = with_interactions(
        model.forest.predict(model.holdout()),
        ["interaction_aircraft_type_cluster_airline"],
    )
    residuals_df = evaluation.with_residuals(scored_df).select(
        *_RESIDUAL_COLUMNS, *evaluation.ALL_SLICES
    )
    with Output(output).new_revision() as revision:
        saved_df = write_parquet(residuals_df, revision / "residuals")
        jobs = {
            name: partial(_write_report, name, saved_df, revision)
            for name in report_names
        }
        return {"residuals": saved_df} | dict(
            zip(jobs, run_concurrently(output.spark, *jobs.values()), strict=True)
        )


def _write_report(name: str, residuals: DataFrame, revision: Folder) -> DataFrame:
    return write_parquet(REPORTS[name](residuals), revision / name)
