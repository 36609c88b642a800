"""Fit bin edges to a DataFrame and compute histograms."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from skyheft.functions.binning import capped_bin, clamped_bin, equal_width_bin
from skyheft.functions.sql import literal
from skyheft.operators.columns import aggregate, with_columns, unpivot, project
from skyheft.operators.quantiles import compute_table_quantiles

BinEdges = Sequence[float | None]


@dataclass(frozen=True)
class EqualWidthBins:
    """Equal-width bins between the minimum and maximum value."""

    value: str
    bins: int = 10

    def formula(self, edges: BinEdges) -> str:
        """Return the SQL expression for the bin number, given the minimum and maximum."""
        low, high = edges
        return equal_width_bin(self.value, literal(low), literal(high), self.bins)


@dataclass(frozen=True)
class CappedBins:
    """Fixed-width bins from 0 to just past an upper quantile. All other values go to bin 0."""

    value: str
    width: float
    cap: float = 0.999

    @property
    def probabilities(self) -> list[float]:
        """The probabilities of the quantiles to fit."""
        return [self.cap]

    def formula(self, edges: BinEdges) -> str:
        """Return the SQL expression for the bin number, given the fitted quantile."""
        return capped_bin(self.value, self.width, literal(edges[0]))


@dataclass(frozen=True)
class QuantileBins:
    """Approximately equal-frequency bins. Equal values share a bin, so there may be fewer bins than requested."""

    value: str
    bins: int = 10

    @property
    def probabilities(self) -> list[float]:
        """The probabilities of the quantiles to fit."""
        return [step / self.bins for step in range(self.bins + 1)]

    def formula(self, edges: BinEdges) -> str:
        """Return the SQL expression for the bin number, given the fitted quantiles."""
        return clamped_bin(self.value, sorted(set(edges) - {None}))


Bins = EqualWidthBins | CappedBins | QuantileBins


def fit_bin_edges(df: DataFrame, bin_specs: Mapping[str, Bins]) -> dict[str, BinEdges]:
    """Fit the edges of all bin specs with one min/max aggregation and one quantile computation."""
    min_max_specs = {
        name: spec
        for name, spec in bin_specs.items()
        if isinstance(spec, EqualWidthBins)
    }
    quantile_specs = {
        name: spec for name, spec in bin_specs.items() if name not in min_max_specs
    }
    edges: dict[str, BinEdges] = {}
    if min_max_specs:
        exprs = {
            name: f"array(double(min({spec.value})), max({spec.value}))"
            for name, spec in min_max_specs.items()
        }
        edges |= aggregate(df, [], exprs).first().asDict()
    if quantile_specs:
        probabilities = sorted(
            {
                probability
                for spec in quantile_specs.values()
                for probability in spec.probabilities
            }
        )
        quantiles = compute_table_quantiles(
            df,
            {name: spec.value for name, spec in quantile_specs.items()},
            probabilities,
        )
        for name, spec in quantile_specs.items():
            edges[name] = [
                quantiles[name][probabilities.index(probability)]
                for probability in spec.probabilities
            ]
    return edges


def compute_histograms(
    df: DataFrame, exprs: Mapping[str, str], count_column: str, n_bins: int = 30
) -> DataFrame:
    """Compute equal-width histograms of several expressions in long format, including empty bins.

    Columns: name, bin_number, lower_edge, upper_edge and ``count_column``. An all-null expression produces no rows.
    """
    long_df = unpivot(
        df,
        [],
        {name: f"double({expr})" for name, expr in exprs.items()},
        "name",
        "value",
    )
    # Both broadcasts are bounded by the arguments: one row per expression, and one per expression and bin.
    bounds_df = aggregate(
        long_df, ["name"], {"low": "min(value)", "high": "max(value)"}
    )
    binned_df = with_columns(
        long_df.join(broadcast(bounds_df), "name"),
        {"bin_number": equal_width_bin("value", "low", "high", n_bins)},
    )
    counts_df = aggregate(binned_df, ["name", "bin_number"], {"row_count": "count(*)"})
    all_bins_df = with_columns(
        bounds_df, {"bin_number": f"explode(sequence(1, {n_bins}))"}
    )
    return project(
        all_bins_df.join(broadcast(counts_df), ["name", "bin_number"], "left"),
        ["name", "bin_number"],
        {
            "lower_edge": f"low + (bin_number - 1) * (high - low) / {n_bins}",
            "upper_edge": f"low + bin_number * (high - low) / {n_bins}",
            count_column: "coalesce(row_count, 0)",
        },
    )
