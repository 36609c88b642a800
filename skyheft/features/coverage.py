"""Data quality checks to run before modelling: join coverage and feature cross cardinality."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from skyheft.features.enrichment import AIRPORT_ROLES, airports_by_code
from skyheft.functions.sql import literal, only_if
from skyheft.operators.columns import aggregate, project, union_by_name
from skyheft.trajectories.summary import MIN_POINTS

# 2 ** 15 HyperLogLog registers give a distinct count with a standard error of about 0.6%.
SKETCH_BITS = 15


def compute_join_coverage(
    flights: DataFrame,
    points: DataFrame,
    archived_summaries: DataFrame,
    specs: DataFrame,
    clusters: DataFrame,
    airports: DataFrame,
) -> DataFrame:
    """Count, per flight date, the flights that are unmatched in each join and will need imputation."""
    observations = union_by_name(
        project(df, ["flight_id", "source_date"], {"archived": flag})
        for df, flag in ((points, "false"), (archived_summaries, "true"))
    )
    coverage_aggs = {
        "has_summary": f"bool_or(archived) OR count(*) >= {MIN_POINTS}",
        "in_several_files": "min(source_date) < max(source_date)",
    }
    airport_lookup = airports_by_code(airports)
    lookups = {
        "without_specs": (specs, "aircraft_type"),
        "without_cluster": (clusters, "aircraft_type"),
        **{
            f"unknown_{role}": (airport_lookup.withColumnRenamed("code", role), role)
            for role in AIRPORT_ROLES
        },
    }
    joined_df = flights
    for unmatched_col, (lookup, join_key) in lookups.items():
        joined_df = joined_df.join(
            project(lookup, [join_key], {unmatched_col: "false"}), join_key, "left"
        )
    return aggregate(
        joined_df.join(
            aggregate(observations, ["flight_id"], coverage_aggs), "flight_id", "left"
        ),
        ["flight_date"],
        {
            "flight_count": "count(*)",
            "labelled_count": "count(tow)",
            "without_summary": "count_if(has_summary IS NOT TRUE)",
            "in_several_files": "count_if(in_several_files)",
            **{
                unmatched_col: f"count_if({unmatched_col} IS NULL)"
                for unmatched_col in lookups
            },
        },
    )


def approximate_distinct(hash_expr: str) -> str:
    """Return a SQL aggregate that estimates the distinct count of non-null hashes with a mergeable HLL sketch."""
    return f"hll_sketch_estimate(hll_sketch_agg({hash_expr}, {SKETCH_BITS}))"


def estimate_cross_cardinality(
    flights: DataFrame, crosses: Iterable[Sequence[str]]
) -> DataFrame:
    """For each feature cross, count the flights with no null operands and estimate its cardinality, in one pass."""
    double_cols = {name for name, data_type in flights.dtypes if data_type == "double"}
    struct_exprs = []
    for operands in crosses:
        all_not_null = " AND ".join(f"{name} IS NOT NULL" for name in operands)
        # Adding zero normalizes -0.0 so that it hashes the same as 0.0.
        hash_expr = f"xxhash64({', '.join(f'{name} + 0D' if name in double_cols else name for name in operands)})"
        cardinality = approximate_distinct(only_if(all_not_null, hash_expr))
        name = literal(".".join(operands))
        struct_exprs.append(
            f"struct({name} AS cross_name, count_if({all_not_null}) AS flight_count, {cardinality} AS level_count)"
        )
    return aggregate(
        flights, [], {"crosses": f"array({', '.join(struct_exprs)})"}
    ).selectExpr("inline(crosses)")
