"""Flight preparation: join side tables, repair invalid values, impute nulls and collapse rare categories.

Step order affects the result, because each statistic is computed on the output of the preceding steps.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame

from skyheft.features import enrichment
from skyheft.features.summaries import (
    FEATURE_MEASURES,
    SummaryFillValues,
    select_best_summaries,
)
from skyheft.features.weight_lines import (
    REGRESSION_COLUMNS,
    fit_weight_regressions_on_complete_flights,
    with_regression_estimate,
)
from skyheft.operators.categories import (
    RarityThreshold,
    collapse_rare,
    fit_common_values,
)
from skyheft.operators.cleaning import Replacements, compute_medians, fill_missing
from skyheft.operators.joins import Lookups, materialize_lookup, broadcast_if_small
from skyheft.session import run_concurrently
from skyheft.sources.files import Folder
from skyheft.sources.outputs import read_parquet, write_parquet
from skyheft.sources.schemas import FLIGHTS
from skyheft.sources.scratch import materialize

# Replacement label and per-column thresholds for categories that are too infrequent to model.
RARE = "Rare"
RARE_THRESHOLDS = {
    "airline": RarityThreshold(share=0.0025),
    "aircraft_type": RarityThreshold(share=0.0025),
    "adep": RarityThreshold(count=3),
    "ades": RarityThreshold(count=3),
    "country_code_adep": RarityThreshold(count=3),
    "country_code_ades": RarityThreshold(count=3),
}

# Missing weather is imputed with zero (calm and dry). All other nulls are imputed with the column median.
ZERO_FILLED_COLUMNS = ("avg_headwind_tailwind", "avg_humidity")
FLIGHT_NUMERIC_COLUMNS = ("flight_duration", "taxiout_time", "flown_distance")
FILLED_COLUMNS = (
    *FLIGHT_NUMERIC_COLUMNS,
    *enrichment.SPEC_COLUMNS,
    *REGRESSION_COLUMNS,
    *FEATURE_MEASURES,
)

PREPARED_COLUMNS = (
    *FLIGHTS,
    *enrichment.SPEC_COLUMNS,
    *REGRESSION_COLUMNS,
    *FEATURE_MEASURES,
    "aircraft_type_cluster",
    *enrichment.COORDINATES,
    "elevation_ft_adep",
    "elevation_ft_ades",
    "great_circle_distance_adep_ades",
    "adep_ades_elevation_ft_diff",
)


@dataclass(frozen=True)
class SideTables:
    """Tables joined to the flights. ``summaries`` is read several times and should be materialized."""

    summaries: DataFrame
    aircraft_specs: DataFrame
    aircraft_clusters: DataFrame
    airports: DataFrame

    def for_flights(self, flight_ids: DataFrame) -> SideTables:
        """Return a copy with summaries filtered to the given flights, to avoid ranking and shuffling the rest."""
        return replace(
            self, summaries=self.summaries.join(flight_ids, "flight_id", "left_semi")
        )


def fit_fill_values(
    flights: DataFrame, columns: Iterable[str]
) -> dict[str, float | None]:
    """Compute the imputation value for each column: zero for weather columns, otherwise the median."""
    columns = list(columns)
    zero_fills = {name: 0.0 for name in columns if name in ZERO_FILLED_COLUMNS}
    return zero_fills | compute_medians(
        flights, [name for name in columns if name not in zero_fills]
    )


def impute_missing_values(flights: DataFrame, fill_values: Replacements) -> DataFrame:
    """Impute nulls, then repair short track distances using the imputed flown distance."""
    return enrichment.repair_track_distance(fill_missing(flights, fill_values))


@dataclass(frozen=True)
class PreparationStatistics:
    """Statistics fitted while preparing a flight table."""

    lines: DataFrame
    repairs: SummaryFillValues
    fill_values: Replacements
    common_values: Lookups

    def save(self, folder: Folder) -> None:
        """Save the weight regressions, medians and common categories."""
        write_parquet(self.lines, folder / "weight_lines")
        write_parquet(self.common_values.table, folder / "common_values")
        folder.write_json(
            "medians.json",
            {"repairs": asdict(self.repairs), "fill_values": self.fill_values},
        )

    @classmethod
    def load(cls, folder: Folder) -> PreparationStatistics:
        """Load the statistics written by ``save``."""
        medians = folder.read_json("medians.json")
        regressions = broadcast_if_small(read_parquet(folder / "weight_lines"))
        common_values = Lookups.measure(
            read_parquet(folder / "common_values"), "column_name"
        )
        return cls(
            regressions,
            SummaryFillValues(**medians["repairs"]),
            medians["fill_values"],
            common_values,
        )

    def apply(self, flights: DataFrame, tables: SideTables) -> DataFrame:
        """Prepare a batch or streaming DataFrame of flights without refitting the statistics."""
        return _impute_and_add_route_geometry(
            _join_side_tables(
                flights, tables, self.lines, self.common_values, self.repairs
            ),
            self.fill_values,
        )


def prepare_flights(
    flights: DataFrame, tables: SideTables, label_filter: str = "true"
) -> tuple[DataFrame, PreparationStatistics]:
    """Return the prepared flights and fitted statistics, materializing the joins so repeated reads are cheap.

    Statistics are fitted on all flights, labelled or not, except for the per-type weight regressions,
    which only use flights matching ``label_filter``.
    """
    regressions, common_values, summary_fill_values = run_concurrently(
        flights.sparkSession,
        lambda: materialize_lookup(
            fit_weight_regressions_on_complete_flights(
                flights.filter(label_filter), tables.aircraft_specs
            )
        ),
        lambda: fit_common_values(flights, RARE_THRESHOLDS),
        lambda: SummaryFillValues.fit(tables.summaries),
    )
    joined = materialize(
        _join_side_tables(
            flights, tables, regressions, common_values, summary_fill_values
        ),
        "joined-flights",
        dictionary=False,
    )
    fill_values = fit_fill_values(joined, FILLED_COLUMNS)
    return _impute_and_add_route_geometry(joined, fill_values), PreparationStatistics(
        regressions, summary_fill_values, fill_values, common_values
    )


def _join_side_tables(
    flights: DataFrame,
    tables: SideTables,
    regressions: DataFrame,
    common_values: Lookups,
    summary_fill_values: SummaryFillValues,
) -> DataFrame:
    """Join the lookups before collapsing rare codes or imputing distances, then join the wide summaries last."""
    flights = with_regression_estimate(
        enrichment.with_aircraft_specs(flights, tables.aircraft_specs), regressions
    )
    flights = enrichment.with_aircraft_cluster(flights, tables.aircraft_clusters)
    flights = collapse_rare(
        enrichment.with_airports(flights, tables.airports),
        common_values,
        RARE_THRESHOLDS,
        RARE,
    )
    measures = summary_fill_values.apply(
        select_best_summaries(tables.summaries).selectExpr(
            "flight_id", *FEATURE_MEASURES
        )
    )
    return flights.join(measures, "flight_id", "left")


def _impute_and_add_route_geometry(
    joined: DataFrame, fill_values: Replacements
) -> DataFrame:
    """Impute nulls, then add route geometry, which falls back on the repaired track distance and is not imputed."""
    return enrichment.with_route_geometry(
        impute_missing_values(joined, fill_values)
    ).selectExpr(*PREPARED_COLUMNS)
