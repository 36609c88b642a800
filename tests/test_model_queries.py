"""Tests for the built-in model queries on the sample tables, using the default forest settings."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pytest import approx

from skyheft.features.interactions import INTERACTIONS
from skyheft.queries import features


def read_flights(folder) -> pd.DataFrame:
    return (
        pd.read_parquet(f"{folder}/flights.parquet")
        .replace([np.inf, -np.inf], np.nan)
        .set_index("flight_id")
    )


def predict_linear_by_type(
    train: pd.DataFrame, flights: pd.DataFrame, min_labels: int
) -> pd.Series:
    """Predict takeoff weight from distance with a least-squares fit for each aircraft type with enough labels."""
    predictions = pd.Series(np.nan, flights.index)
    for aircraft_type, group in train.dropna(subset=["tow", "flown_distance"]).groupby(
        "aircraft_type"
    ):
        if len(group) >= min_labels and group.flown_distance.nunique() > 1:
            distances = flights.flown_distance[flights.aircraft_type == aircraft_type]
            predictions[distances.index] = np.polyval(
                np.polyfit(group.flown_distance, group.tow, 1), distances
            )
    return predictions


def test_builds_all_interaction_features_for_every_flight(spark, sample_dir):
    interactions = (
        features.build_interaction_features(spark, sample_dir)
        .toPandas()
        .set_index("flight_id")
    )
    assert (
        list(interactions.columns) == list(INTERACTIONS)
        and interactions.notna().any().all()
    )
    assert sorted(interactions.index) == sorted(read_flights(sample_dir).index)
