"""Build the feature table and fit the statistics needed to compute the same features for new flights."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from skyheft.features import derived
from skyheft.features.enrichment import COORDINATES
from skyheft.features.feature_set import FittedFeatures
from skyheft.features.interactions import INTERACTIONS, PRODUCTS, with_interactions
from skyheft.features.preparation import (
    PREPARED_COLUMNS,
    RARE,
    PreparationStatistics,
    SideTables,
    prepare_flights,
)
from skyheft.features.summaries import FEATURE_MEASURES
from skyheft.operators.categories import collapse_rare
from skyheft.sources.files import Folder

# Feature table columns excluded from the model inputs.
NON_INPUT_COLUMNS = {
    "flight_id",
    "tow",
    "flight_date",
    "actual_offblock_time",
    "arrival_time",
    "callsign",
    "name_adep",
    "name_ades",
    *COORDINATES,
    "wtc",
    "iqr_groundspeed",
    "great_circle_distance",
}

FEATURE_COLUMNS = (*PREPARED_COLUMNS, *derived.DERIVED_FEATURES.features, *INTERACTIONS)
MODEL_INPUTS = tuple(name for name in FEATURE_COLUMNS if name not in NON_INPUT_COLUMNS)

# The direct route distance is included because it falls back on the track distance.
_TRAJECTORY_DEPENDENT_COLUMNS = {
    *FEATURE_MEASURES,
    *derived.TRAJECTORY_FEATURES.features,
    "great_circle_distance_adep_ades",
    *derived.ROUTE_FEATURES.features,
}
INPUTS_WITHOUT_TRAJECTORIES = tuple(
    name
    for name in MODEL_INPUTS
    if _TRAJECTORY_DEPENDENT_COLUMNS.isdisjoint(INTERACTIONS.get(name, [name]))
)


@dataclass(frozen=True)
class FeatureStatistics:
    """Statistics fitted while building a feature table."""

    preparation: PreparationStatistics
    features: FittedFeatures

    def apply(self, flights: DataFrame, tables: SideTables) -> DataFrame:
        """Compute features for a batch or streaming DataFrame. Each flight is transformed independently."""
        return with_interactions(
            self.features.add_to(self.preparation.apply(flights, tables)), PRODUCTS
        )

    def with_traffic_of(self, flights: DataFrame) -> FeatureStatistics:
        """Return a copy with traffic counts for unseen airports and dates added from ``flights``, labelled or not."""
        movements = flights.select("adep", "ades", "flight_date")
        collapsed = collapse_rare(
            movements, self.preparation.common_values, ["adep", "ades"], RARE
        )
        return replace(
            self,
            features=self.features.extended(
                collapsed, derived.AIRPORT_TRAFFIC_FEATURES.statistics
            ),
        )

    def save(self, folder: Folder) -> None:
        """Save the statistics to a new folder."""
        self.preparation.save(folder)
        self.features.save(folder)

    @classmethod
    def load(cls, folder: Folder) -> FeatureStatistics:
        """Load the statistics written by ``save``."""
        return cls(
            PreparationStatistics.load(folder),
            FittedFeatures.load(derived.DERIVED_FEATURES, folder),
        )


@dataclass(frozen=True)
class FeatureTable:
    """One row of features per flight, with the fitted statistics used to compute them.

    Feature cross labels are omitted because they would double the row size. The model encodes crosses
    from their operands, and ``with_interactions`` adds the labels for human-readable output.
    """

    rows: DataFrame
    statistics: FeatureStatistics


def build_features(
    flights: DataFrame, tables: SideTables, label_filter: str = "true"
) -> FeatureTable:
    """Prepare the flights and derive their features, using labels only from flights matching ``label_filter``."""
    prepared, preparation_stats = prepare_flights(flights, tables, label_filter)
    fitted = derived.DERIVED_FEATURES.fit(prepared)
    return FeatureTable(
        with_interactions(fitted.add_to(prepared), PRODUCTS),
        FeatureStatistics(preparation_stats, fitted),
    )
