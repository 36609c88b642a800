"""Usage profiles per aircraft type, and clustering of types with similar profiles."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from skyheft.features.coverage import approximate_distinct
from skyheft.functions.numeric import ratio
from skyheft.functions.sql import literal
from skyheft.operators.columns import aggregate, with_columns, project
from skyheft.operators.joins import join_null_safe
from skyheft.operators.quantiles import Quantile, compute_group_quantiles, median
from skyheft.operators.ranking import top_n_per_group
from skyheft.operators.skew import GroupedTable
from skyheft.sources.scratch import checkpoint

CLUSTER_FEATURES = (
    "flight_count",
    "distinct_operators",
    "median_flown_distance",
    "median_flown_velocity",
    "median_tow",
)

_MAX_ITERATIONS = 1000
_MAX_ATTEMPTS = 20
_TYPES_PER_PARTITION = 100_000


def profile_types(flights: DataFrame) -> DataFrame:
    """Compute flight and operator counts, and distance, pace and weight statistics, per aircraft type.

    A null airline counts as one operator. Despite their names, both velocity columns are in minutes per mile.
    """
    agg_exprs = {
        "flight_count": "count(*)",
        "distinct_operators": "count(DISTINCT airline) + max(int(airline IS NULL))",
        "min_flown_distance": "min(flown_distance)",
        "max_flown_distance": "max(flown_distance)",
        "max_flown_velocity": f"max({ratio('flight_duration', 'flown_distance')})",
    }
    quantiles = {
        "median_flown_distance": median("flown_distance"),
        "median_flight_duration": median("flight_duration"),
        "median_tow": median("tow"),
        "p25_tow": Quantile("tow", 0.25),
    }
    keys = ["aircraft_type"]
    grouped = GroupedTable(flights, keys).narrowed_to(
        quantile.value for quantile in quantiles.values()
    )
    profile = join_null_safe(
        aggregate(flights, keys, agg_exprs),
        compute_group_quantiles(grouped, quantiles),
        keys,
    )
    return with_columns(
        profile,
        {
            "median_flown_velocity": ratio(
                "median_flight_duration", "median_flown_distance"
            )
        },
    )


def approximate_type_profile(flights: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate operator counts and quantiles per aircraft type in a single pass, using sketches."""
    tow_quantiles_expr = f"percentile_approx(tow, array(0.5, 0.25), {accuracy})"
    return aggregate(
        flights,
        ["aircraft_type"],
        {
            "flight_count": "count(*)",
            "distinct_operators": approximate_distinct(
                "xxhash64(airline, airline IS NULL)"
            ),
            "median_flown_distance": f"percentile_approx(flown_distance, 0.5, {accuracy})",
            "median_flight_duration": f"percentile_approx(flight_duration, 0.5, {accuracy})",
            "median_tow": f"get({tow_quantiles_expr}, 0)",
            "p25_tow": f"get({tow_quantiles_expr}, 1)",
        },
    )


def cluster_types(
    profile: DataFrame, n_clusters: int = 5, seed: int = 123
) -> DataFrame:
    """Add ``aircraft_type_cluster`` by running k-means on the standardised ``CLUSTER_FEATURES``.

    Clusters are numbered from 1, ordered by their minimum ``aircraft_type``. Fewer than ``n_clusters`` are
    produced if there are not enough distinct profiles. Types with a missing feature get a null cluster.
    """
    profile = checkpoint(profile.filter("aircraft_type IS NOT NULL"))
    complete_df = profile.dropna(subset=list(CLUSTER_FEATURES))
    scaling_exprs = {
        name: f"array(avg({name}), if(min({name}) < max({name}), stddev({name}), 0))"
        for name in CLUSTER_FEATURES
    }
    features_expr = f"array({', '.join(CLUSTER_FEATURES)})"
    stats = aggregate(
        complete_df,
        [],
        {
            "types": "count(*)",
            "profiles": f"count(DISTINCT {features_expr})",
            **scaling_exprs,
        },
    ).first()

    if stats.profiles <= n_clusters or n_clusters == 1:
        assignments = project(
            complete_df,
            ["aircraft_type"],
            {"group": features_expr if n_clusters > 1 else "0"},
        )
    else:
        z_score_exprs = [
            f"coalesce(try_divide({name} - {literal(stats[name][0])}, {literal(stats[name][1])}), 0)"
            for name in CLUSTER_FEATURES
        ]
        # Initial centroids are sampled by row position, so partition and sort by type for deterministic results.
        features = (
            complete_df.repartition(
                1 + stats.types // _TYPES_PER_PARTITION, "aircraft_type"
            )
            .sortWithinPartitions("aircraft_type")
            .select(
                "aircraft_type",
                array_to_vector(expr(f"array({', '.join(z_score_exprs)})")).alias(
                    "features"
                ),
            )
        )
        assignments = _run_kmeans(features, n_clusters, seed)

    clusters = aggregate(assignments, ["group"], {"first_type": "min(aircraft_type)"})
    cluster_ids = top_n_per_group(
        clusters, ["first_type"], n_clusters, "aircraft_type_cluster"
    )
    type_clusters = assignments.join(cluster_ids, "group").select(
        "aircraft_type", "aircraft_type_cluster"
    )
    return profile.join(type_clusters, "aircraft_type", "left")


def _run_kmeans(features: DataFrame, n_clusters: int, seed: int) -> DataFrame:
    """Run k-means to convergence, retrying with a new seed if Spark produces an empty cluster."""
    kmeans = KMeans(
        k=n_clusters, tol=0.0, maxIter=_MAX_ITERATIONS, predictionCol="group"
    )
    for attempt in range(_MAX_ATTEMPTS):
        model = kmeans.setSeed(seed + attempt).fit(features)
        if sum(size > 0 for size in model.summary.clusterSizes) == n_clusters:
            return model.transform(features)
    raise RuntimeError(
        f"k-means found no {n_clusters} non-empty clusters in {_MAX_ATTEMPTS} starts."
    )
