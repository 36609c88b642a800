"""Find the dominant frequency of ordered series of any length.

Spark has no Fourier transform, so the FFT runs in NumPy on the executors. A series that fits in one
task is transformed there. A longer one is reshaped into a square grid and transformed by column and
by row, with a shuffle in between, so that no task holds more than about sqrt(length) values.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, pandas_udf

from skyheft.functions.sql import column_list, literal, only_if, quoted
from skyheft.operators.columns import aggregate, with_columns, unpivot, project
from skyheft.operators.joins import materialize_lookup, join_null_safe
from skyheft.operators.skew import GroupedTable
from skyheft.operators.windows import count_preceding_rows, apply_window_by_slice
from skyheft.session import shuffle_partitions
from skyheft.sources.scratch import checkpoint

# Pickle the UDFs by value, so executors need NumPy and pandas but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Magnitudes of at least this fraction of the maximum count as tied. Ties resolve to the lowest frequency.
_PEAK_TIE_RATIO = 1 - 1e-9


def dominant_frequencies(
    groups: GroupedTable, order_by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Find the spectral peaks of each group and column, treating the values as equally spaced.

    ``dominant_freq_<column>`` is 1 plus the number of cycles with the largest magnitude.
    ``dominant_cycles_<column>`` is the dominant number of cycles excluding the DC component, or 0 for
    a constant series. Both are 0 if any value is null.
    """
    (regular_df, oversized_df), keys = groups.by_size, groups.keys
    peaks_df = _find_short_series_peaks(regular_df, keys, order_by, columns)
    return (
        peaks_df
        if oversized_df is None
        else peaks_df.unionByName(
            _find_long_series_peaks(oversized_df, keys, order_by, columns)
        )
    )


def _find_short_series_peaks(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    series_df = aggregate(
        df,
        keys,
        {
            "_rows": f"sort_array(collect_list(struct({column_list([*order_by, *columns])})))"
        },
    )
    peaks_udf = pandas_udf(_find_peaks, "freq bigint, cycles bigint")
    peaks_df = series_df.select(
        *keys, *(peaks_udf(col("_rows").getField(name)).alias(name) for name in columns)
    )
    exprs = {
        f"dominant_{kind}_{name}": f"{quoted(name)}.{kind}"
        for kind in ("freq", "cycles")
        for name in columns
    }
    return project(peaks_df, keys, exprs)


def _find_peaks(series: pd.Series) -> pd.DataFrame:
    """Compute ``freq`` and ``cycles`` for a batch of series, transforming those of equal length together."""
    arrays = series.to_numpy()
    peaks = np.zeros((len(arrays), 2), np.int64)
    for length, indices in series.groupby(series.map(len)).indices.items():
        values = np.stack(arrays[indices]).astype(np.float64)
        # Subtract the mean so that a large DC component does not reduce the precision of the other magnitudes.
        magnitudes = np.abs(np.fft.rfft(values - values.mean(axis=1, keepdims=True)))
        magnitudes[:, 0] = np.abs(values.sum(axis=1))
        peaks[indices, 0] = np.where(
            np.isnan(values).any(axis=1), 0, 1 + _first_peak_index(magnitudes)
        )
        if length > 1:
            peaks[indices, 1] = np.where(
                np.ptp(values, axis=1) > 0, 1 + _first_peak_index(magnitudes[:, 1:]), 0
            )
    return pd.DataFrame(peaks, columns=["freq", "cycles"])


def _first_peak_index(magnitudes: np.ndarray) -> np.ndarray:
    return (
        magnitudes >= _PEAK_TIE_RATIO * magnitudes.max(axis=1, keepdims=True)
    ).argmax(axis=1)


def _find_long_series_peaks(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    series_keys = [*keys, "_series"]
    value_exprs = {
        name: f"coalesce(double({quoted(name)}), double('nan'))" for name in columns
    }
    stat_exprs = {
        "_length": "count(*)",
        "_sum": "sum(_value)",
        "_has_cycles": "NOT isnan(sum(_value)) AND min(_value) < max(_value)",
        "_side": "ceil(sqrt(2 * count(*)))",
    }
    stats_df = materialize_lookup(
        aggregate(
            unpivot(df, keys, value_exprs, "_series", "_value"), series_keys, stat_exprs
        )
    )
    indexed_df = apply_window_by_slice(
        df, keys, order_by, {"_position": count_preceding_rows()}
    )
    samples_df = unpivot(
        indexed_df, [*keys, "_position"], value_exprs, "_series", "_value"
    )
    spectrum_df = checkpoint(
        _compute_distributed_spectrum(
            samples_df, stats_df.where("_has_cycles"), series_keys
        )
    )

    maxima_df = materialize_lookup(
        aggregate(spectrum_df, series_keys, {"_largest": "max(_magnitude)"})
    )
    threshold = f"{literal(_PEAK_TIE_RATIO)} * greatest(_largest, abs(_sum))"
    peaks_df = aggregate(
        join_null_safe(
            join_null_safe(spectrum_df, maxima_df, series_keys), stats_df, series_keys
        ),
        series_keys,
        {
            "_peak": f"min(if(abs(_sum) >= {threshold}, 0, {only_if(f'_magnitude >= {threshold}', '_cycles')}))",
            "_cyclic_peak": f"min(_cycles) FILTER (WHERE _magnitude >= {literal(_PEAK_TIE_RATIO)} * _largest)",
        },
    )
    peak_exprs = {
        "freq": "if(isnan(_sum), 0, 1 + coalesce(_peak, 0))",
        "cycles": "coalesce(_cyclic_peak, 0)",
    }
    pivot_exprs = {
        f"dominant_{kind}_{name}": f"max({expr}) FILTER (WHERE _series = {literal(name)})"
        for kind, expr in peak_exprs.items()
        for name in columns
    }
    return aggregate(join_null_safe(stats_df, peaks_df, series_keys), keys, pivot_exprs)


def _compute_distributed_spectrum(
    samples_df: DataFrame, series: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute the magnitudes at 1 to length / 2 cycles for series that span multiple partitions.

    Bluestein's algorithm (1970) expresses a DFT of any length as a convolution with a chirp, which can
    be zero-padded. The convolution is padded to ``_side`` squared and computed with Bailey's four-step
    FFT (1990): column FFTs, then forward and inverse row FFTs, then inverse column FFTs.
    """
    grid_keys = [*keys, "_length", "_side"]
    n_partitions = shuffle_partitions(samples_df.sparkSession)
    angle = "pi() * double(CAST(_position AS decimal(18, 0)) * _position % (2 * _length)) / _length"
    centered_df = with_columns(
        join_null_safe(samples_df, series, keys, "inner"),
        {"_value": "_value - _sum / _length", "_angle": angle},
    )
    # The chirp is symmetric, so every position after the first is also mirrored to the end of the padded array.
    mirror_index = "(_side * _side - _position) % (_side * _side)"
    cells_df = centered_df.selectExpr(
        *map(quoted, grid_keys),
        "_angle",
        f"stack(2, _position, _value, nullif({mirror_index}, 0), 0D) AS (_cell, _sample)",
    ).where("_cell IS NOT NULL")
    df = project(
        cells_df,
        [*grid_keys, "_angle", "_sample"],
        {"_row": "_cell DIV _side", "_column": "_cell % _side"},
    )

    key_schema = df.select(*grid_keys).schema.toDDL()
    cell_schema = (
        f"{key_schema}, _row bigint, _column bigint, _real double, _imag double"
    )
    for axis, step, step_schema in (
        (
            "_column",
            _fft_column,
            f"{cell_schema}, _chirp_real double, _chirp_imag double",
        ),
        ("_row", _convolve_row, cell_schema),
        (
            "_column",
            _inverse_fft_column,
            f"{key_schema}, _cycles bigint, _magnitude double",
        ),
    ):
        grouped = df.repartition(n_partitions, *grid_keys, axis).groupBy(
            *grid_keys, axis
        )
        df = grouped.applyInPandas(_wrap_with_grid_keys(step, grid_keys), step_schema)
    return df


def _wrap_with_grid_keys(
    step: Callable[[pd.DataFrame, int, int], dict], grid_keys: Sequence[str]
) -> Callable:
    """Wrap a row or column step for ``applyInPandas``, adding the grid's key columns to its result."""

    def apply_step(key, cells):
        key_values = dict(zip(grid_keys, key[:-1], strict=True))
        return pd.DataFrame(step(cells, key[-1], key_values["_side"])).assign(
            **key_values
        )

    return apply_step


def _to_dense_vector(indices: pd.Series, values: pd.Series, side: int) -> np.ndarray:
    vector = np.zeros(side, np.complex128)
    vector[indices.to_numpy()] = values.to_numpy()
    return vector


def _twiddle_factors(index: int, side: int) -> np.ndarray:
    return np.exp(-2j * np.pi * (index / side) * (np.arange(side) / side))


def _fft_column(cells: pd.DataFrame, column: int, side: int) -> dict:
    """Apply the FFT and twiddle factors to one grid column of the signal and of the chirp."""
    chirp = np.exp(1j * cells["_angle"])
    signal, kernel = (
        np.fft.fft(_to_dense_vector(cells["_row"], values, side))
        * _twiddle_factors(column, side)
        for values in (cells["_sample"] / chirp, chirp)
    )
    parts = {
        "_real": signal.real,
        "_imag": signal.imag,
        "_chirp_real": kernel.real,
        "_chirp_imag": kernel.imag,
    }
    return {"_row": np.arange(side), "_column": column, **parts}


def _convolve_row(cells: pd.DataFrame, row: int, side: int) -> dict:
    """Complete both forward FFTs along one grid row, multiply them and start the inverse FFT."""
    signal = np.fft.fft(
        _to_dense_vector(cells["_column"], cells["_real"] + 1j * cells["_imag"], side)
    )
    kernel = np.fft.fft(
        _to_dense_vector(
            cells["_column"], cells["_chirp_real"] + 1j * cells["_chirp_imag"], side
        )
    )
    product = np.fft.ifft(signal * kernel) / _twiddle_factors(row, side)
    return {
        "_row": row,
        "_column": np.arange(side),
        "_real": product.real,
        "_imag": product.imag,
    }


def _inverse_fft_column(cells: pd.DataFrame, column: int, side: int) -> dict:
    """Complete the inverse FFT for one grid column and keep the magnitudes at 1 to length / 2 cycles."""
    magnitudes = np.abs(
        np.fft.ifft(
            _to_dense_vector(cells["_row"], cells["_real"] + 1j * cells["_imag"], side)
        )
    )
    cycles = np.arange(side) * side + column
    in_range = (cycles >= 1) & (cycles <= cells["_length"].iloc[0] // 2)
    return {"_cycles": cycles[in_range], "_magnitude": magnitudes[in_range]}
