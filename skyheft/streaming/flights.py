"""Streaming airport traffic counts and weight predictions from flight records."""

from __future__ import annotations

from pyspark.sql import DataFrame

from skyheft.features.preparation import SideTables
from skyheft.operators.columns import aggregate
from skyheft.operators.joins import materialize_lookup
from skyheft.plans.scoring import PREDICTIONS_SCHEMA, predict_weights
from skyheft.plans.training import SavedModel
from skyheft.sources.files import Folder
from skyheft.sources.keyed_table import FLIGHT_PARTITION_EXPR, KeyedTable
from skyheft.sources.schemas import FLIGHTS
from skyheft.sources.tables import stream_table
from skyheft.streaming.runner import AVAILABLE_NOW, Pace, run_stream, upsert_changes

# Batches up to this size are scored without repartitioning, since the shuffle would take longer than the scoring.
_SMALL_BATCH_THRESHOLD = 2000


def watch_airport_traffic(
    flights: Folder, output: Folder, pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Maintain departure and arrival counts per airport and flight date, and return the output table."""
    movements = stream_table(flights, FLIGHTS, pace.files_per_batch).selectExpr(
        "stack(2, adep, true, ades, false) AS (airport_code, departs)", "flight_date"
    )
    keys = ["airport_code", "flight_date"]
    count_exprs = {
        "departure_traffic": "count_if(departs)",
        "arrival_traffic": "count_if(NOT departs)",
    }
    return upsert_changes(
        aggregate(movements, keys, count_exprs), KeyedTable(output, keys), pace
    )


def score_flight_stream(
    flights: Folder,
    side_tables: SideTables,
    model: SavedModel,
    output: Folder,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert the saved model's weight prediction for each incoming unlabelled flight, and return all predictions.

    Nothing is refitted, so the predictions match those from batch scoring.
    """
    predictions = KeyedTable(output, ["flight_id"], FLIGHT_PARTITION_EXPR)

    def score_batch(batch_df: DataFrame, _batch_id: int) -> None:
        flight_ids = materialize_lookup(batch_df.select("flight_id"))
        batch_tables = side_tables.for_flights(flight_ids)
        predictions.upsert(
            predict_weights(
                model,
                batch_df,
                batch_tables,
                spread=flight_ids.count() > _SMALL_BATCH_THRESHOLD,
            )
        )

    unlabelled = stream_table(flights, FLIGHTS, pace.files_per_batch).filter(
        "tow IS NULL"
    )
    run_stream(unlabelled.writeStream.foreachBatch(score_batch), output, pace)
    return predictions.read_or_empty(PREDICTIONS_SCHEMA)
