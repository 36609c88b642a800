"""Persist the prepared flights and the feature table, each with its fitted statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame

from skyheft.features.encoding import Encoder
from skyheft.features.interactions import CROSSES, with_interactions
from skyheft.features.preparation import SideTables, prepare_flights
from skyheft.features.table import MODEL_INPUTS, FeatureStatistics, FeatureTable
from skyheft.sources.files import Folder
from skyheft.sources.outputs import Output, read_parquet, write_parquet


def write_prepared_flights(
    flights_df: DataFrame, side_tables: SideTables, output: Folder
) -> DataFrame:
    """Prepare and write the flights, along with the fitted regressions, medians and retained categories."""
    prepared_df, statistics = prepare_flights(flights_df, side_tables)
    with Output(output).new_revision() as revision:
        statistics.save(revision / "statistics")
        return write_parquet(prepared_df, revision / "flights")


def write_feature_table(feature_table: FeatureTable, output: Folder) -> DataFrame:
    """Write the features and feature crosses, along with their statistics, category levels and model input list."""
    with Output(output).new_revision() as revision:
        saved_df = write_parquet(
            with_interactions(feature_table.rows, CROSSES), revision / "features"
        )
        feature_table.statistics.save(revision / "statistics")
        Encoder.fit(saved_df.filter("tow IS NOT NULL")).save(revision / "encoding")
        revision.write_json("model_inputs.json", MODEL_INPUTS)
        return saved_df


def load_feature_table(output: Folder) -> FeatureTable:
    """Load the latest revision of the feature table from ``output``."""
    revision = Output(output).current()
    features_df = read_parquet(revision / "features").drop(*CROSSES)
    return FeatureTable(features_df, FeatureStatistics.load(revision / "statistics"))
