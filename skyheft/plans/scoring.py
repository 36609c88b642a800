"""Batch scoring: predict the take-off weight of unlabelled flights with a saved model."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from skyheft.features.derived import AIRPORT_TRAFFIC_FEATURES
from skyheft.features.preparation import SideTables
from skyheft.operators.joins import broadcast_if_small
from skyheft.plans.training import SavedModel
from skyheft.session import run_concurrently
from skyheft.sources.files import Folder
from skyheft.sources.outputs import CSV_OPTIONS, Output
from skyheft.sources.scratch import materialize

logger = logging.getLogger(__name__)

PREDICTIONS_SCHEMA = "flight_id bigint, tow double"


@dataclass(frozen=True)
class EstimatesFile:
    """A CSV output of flight_id and predicted tow, stored in a folder as ``<name>_<version>_<run_id>.csv``."""

    folder: Folder
    name: str
    version: str
    run_id: str

    @property
    def output(self) -> Output:
        """The versioned output that holds the predictions."""
        return Output(self.folder / f"{self.name}_{self.version}_{self.run_id}.csv")

    def write(self, predictions_df: DataFrame, single_file: bool = False) -> DataFrame:
        """Write the predictions and log the row count. Use ``single_file`` only for small outputs."""
        saved_df = self.output.replace_with_csv(
            predictions_df.repartition(1) if single_file else predictions_df
        )
        logger.info(
            "Estimated the take-off weight of %d flights into %s",
            saved_df.count(),
            self.output.current().path,
        )
        return saved_df

    def read(self) -> DataFrame:
        """Read the saved predictions."""
        reader = self.folder.spark.read.schema(PREDICTIONS_SCHEMA).options(
            **CSV_OPTIONS
        )
        return reader.csv(self.output.current().path)


def predict_from_features(
    model: SavedModel, features_df: DataFrame, spread: bool = True
) -> DataFrame:
    """Return flight_id and predicted tow for the unlabelled rows of a feature table."""
    return model.forest.predict(features_df.filter("tow IS NULL"), spread).selectExpr(
        "flight_id", "prediction AS tow"
    )


def predict_weights(
    model: SavedModel,
    flights_df: DataFrame,
    side_tables: SideTables,
    spread: bool = True,
) -> DataFrame:
    """Return flight_id and predicted tow for unlabelled flights, using the feature statistics saved in training."""
    features_df = _load_features_and_forest(
        model, lambda: model.statistics.apply(flights_df, side_tables)
    )
    return predict_from_features(model, features_df, spread)


def _load_features_and_forest(
    model: SavedModel, build_features: Callable[[], DataFrame]
) -> DataFrame:
    """Return the features, loading their statistics and building their plan while the trees are read and broadcast."""
    return run_concurrently(
        model.models.spark, build_features, lambda: model.forest.shared_groves
    )[0]


def score_flights(
    flights_df: DataFrame,
    side_tables: SideTables,
    models_dir: Folder,
    target: EstimatesFile,
    single_file: bool = False,
    count_new_traffic: bool = False,
) -> DataFrame:
    """Load the target's model version and write predictions for all unlabelled flights, without refitting.

    The model only has airport traffic counts for its training days. ``count_new_traffic`` computes counts for
    other days from ``flights_df``, which should then contain all flights on those days. A warning is logged if
    any flights have missing counts. Returns the predictions with the traffic features used for scoring.
    """
    model = SavedModel(models_dir, target.version)

    def build_features() -> DataFrame:
        statistics = (
            model.statistics.with_traffic_of(flights_df)
            if count_new_traffic
            else model.statistics
        )
        unlabelled_df = flights_df.filter("tow IS NULL")
        return statistics.apply(
            unlabelled_df,
            side_tables.for_flights(
                broadcast_if_small(unlabelled_df.select("flight_id"))
            ),
        )

    predictions_df = model.forest.predict(
        _load_features_and_forest(model, build_features)
    )
    columns = [
        "flight_id",
        "flight_date",
        "adep",
        "ades",
        *AIRPORT_TRAFFIC_FEATURES.features,
        "prediction AS tow",
    ]
    scored_df = materialize(predictions_df.selectExpr(*columns), "estimates")
    target.write(scored_df.select("flight_id", "tow"), single_file)
    if num_missing := scored_df.filter(
        "departure_traffic IS NULL OR arrival_traffic IS NULL"
    ).count():
        logger.warning(
            "%d flights were scored without traffic counts; --count-new-traffic would count them",
            num_missing,
        )
    return scored_df
