"""Estimate altitude and climb rate from noisy, irregularly sampled readings with a constant-velocity Kalman filter.

Filtering is parallel and exact, even for an address that reports without gaps. Each chunk of readings is first
reduced to a transition that applies to any initial state (Särkkä and García-Fernández 2021). Composing these
transitions gives the exact state at every chunk boundary, and each chunk is then filtered from that state.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, lag, lead, lit

from wakeline.functions.reports import is_plausible
from wakeline.operators.sequences import (
    CHUNK,
    CHUNK_SECONDS,
    IS_OWN,
    map_groups,
    assign_overlapping_chunks,
)
from wakeline.operators.tracks import aggregate_per_contact
from wakeline.session import materialize

RESTART_AFTER_SECONDS = 300
INITIAL_VARIANCE = 100.0
READING_VARIANCE = 100.0
ACCELERATION_NOISE = 0.01

_KEY_COLUMNS = ["icao24", CHUNK, "last_contact"]
_KEY_SCHEMA = f"icao24 string, {CHUNK} long, last_contact long"
_STATE_COLUMNS = ["altitude", "climb_rate", "var_altitude", "covariance", "var_rate"]


def _iter_step_indices(starts: np.ndarray, num_rows: int) -> Iterator[np.ndarray]:
    """Yield the indices of the second row of every run that has one, then the third, and so on."""
    lengths = np.diff(starts, append=num_rows)
    longest_first = np.argsort(-lengths)
    starts = starts[longest_first]
    lengths = lengths[longest_first]
    for step, num_active_runs in enumerate(
        np.searchsorted(-lengths, -np.arange(1, lengths[0])), start=1
    ):
        yield starts[:num_active_runs] + step


def _run_kalman_filter(
    readings: pd.DataFrame, starts: np.ndarray, mean: np.ndarray, variances: np.ndarray
) -> np.ndarray:
    """Filter each run in place, starting from the state in its first row, and return the standardised innovations.

    The last axis of ``mean`` holds an affine form: the coefficients of any unknowns, followed by the constant term.
    """
    measurements = readings["reading"].to_numpy(dtype=float)
    gaps = readings["gap"].to_numpy(dtype=float)
    (altitude, rate), innovations = mean, np.zeros(mean.shape[1:])
    for idx in _iter_step_indices(starts, len(readings)):
        dt, (var_altitude, covariance, var_rate) = (
            gaps[idx, None],
            variances[:, idx - 1, None],
        )
        process_noise = ACCELERATION_NOISE * dt
        var_altitude = var_altitude + dt * (
            2 * covariance + dt * (var_rate + process_noise / 3)
        )
        covariance = covariance + dt * (var_rate + process_noise / 2)
        predicted = altitude[idx - 1] + dt * rate[idx - 1]
        var_innovation = var_altitude + READING_VARIANCE
        innovation = -predicted
        innovation[:, -1] += measurements[idx]

        altitude[idx] = predicted + var_altitude / var_innovation * innovation
        rate[idx] = rate[idx - 1] + covariance / var_innovation * innovation
        prior_weight = READING_VARIANCE / var_innovation
        variances[:, idx, None] = (
            var_altitude * prior_weight,
            covariance * prior_weight,
            var_rate + process_noise - covariance**2 / var_innovation,
        )
        innovations[idx] = innovation / np.sqrt(var_innovation)
    return innovations


def _compute_run_transitions(
    readings: pd.DataFrame, starts: np.ndarray
) -> pd.DataFrame:
    """Compute the transition for each run that continues into the next chunk.

    A transition holds the final state conditional on the initial state, and the information that the run's
    readings provide about the initial state.
    """
    is_continuation = ~readings[IS_OWN].to_numpy()
    mean = np.zeros((2, len(readings), 3))
    variances = np.zeros((3, len(readings)))
    mean[0, :, 0], mean[1, :, 1], mean[0, :, 2] = (
        is_continuation,
        is_continuation,
        readings["reading"].where(~is_continuation, 0),
    )
    variances[[0, 2]] = INITIAL_VARIANCE * ~is_continuation
    innovations = _run_kalman_filter(readings, starts, mean, variances)
    information = np.add.reduceat(
        innovations[:, :2, None] * innovations[:, None], starts
    )

    ends = np.append(starts[1:], len(readings)) - 1
    transitions = np.column_stack(
        [*mean[:, ends], *information.swapaxes(0, 1), *variances[[0, 1, 1, 2]][:, ends]]
    )
    last_rows = readings.iloc[ends]
    return last_rows[_KEY_COLUMNS].assign(
        is_first=~is_continuation[starts], effect=list(transitions)
    )[last_rows["hands_over"]]


def _propagate_boundary_states(runs: pd.DataFrame, starts: np.ndarray) -> pd.DataFrame:
    """Apply each run's transition to the final state of the previous run."""
    affine_forms, information, covariance = (
        part.reshape(len(runs), 2, -1)
        for part in np.hsplit(np.stack(runs.effect), [6, 12])
    )
    transition_matrix = affine_forms[:, :, :2]
    mean = affine_forms[:, :, 2:]
    for idx in _iter_step_indices(starts, len(runs)):
        gain = transition_matrix[idx] @ np.linalg.inv(
            np.eye(2) + covariance[idx - 1] @ information[idx, :, :2]
        )
        mean[idx] += gain @ (
            mean[idx - 1] - covariance[idx - 1] @ information[idx, :, 2:]
        )
        covariance[idx] += (
            gain @ covariance[idx - 1] @ transition_matrix[idx].swapaxes(1, 2)
        )
    state = (
        *mean[:, :, 0].T,
        covariance[:, 0, 0],
        covariance[:, 0, 1],
        covariance[:, 1, 1],
    )
    return runs[_KEY_COLUMNS].assign(**dict(zip(_STATE_COLUMNS, state)))


def _compute_filtered_states(
    readings: pd.DataFrame, starts: np.ndarray
) -> pd.DataFrame:
    initial_state = dict(
        zip(
            _STATE_COLUMNS,
            (readings["reading"], 0.0, INITIAL_VARIANCE, 0.0, INITIAL_VARIANCE),
        )
    )
    state = (
        readings[_STATE_COLUMNS].fillna(initial_state).to_numpy(dtype=float).T.copy()
    )
    _run_kalman_filter(readings, starts, state[:2, :, None], state[2:])
    results = readings[["icao24", "last_contact"]].assign(
        altitude=state[0], climb_rate=state[1]
    )
    return results[readings["reading"].notna()]


def smooth_altitudes(history: DataFrame) -> DataFrame:
    """Return the filtered ``altitude`` and ``climb_rate`` after each reading. Only a long gap resets the filter."""
    readings = aggregate_per_contact(
        history.where(is_plausible("baro_altitude")), reading=col("baro_altitude")
    )
    chunk_window = Window.partitionBy(*_KEY_COLUMNS[:2]).orderBy(_KEY_COLUMNS[2])
    time = col("last_contact")
    is_own = col(IS_OWN)
    # The last reading before a boundary is copied to the start of the next chunk as a placeholder for the unknown state.
    crosses_boundary = (
        lead(time).over(chunk_window) - time <= RESTART_AFTER_SECONDS
    ) & (lead(is_own).over(chunk_window) != is_own)
    chunked = materialize(
        assign_overlapping_chunks(
            readings,
            "last_contact",
            CHUNK_SECONDS,
            RESTART_AFTER_SECONDS,
            RESTART_AFTER_SECONDS,
        )
        .withColumns(
            {
                "gap": time - lag(time).over(chunk_window),
                "hands_over": crosses_boundary.eqNullSafe(True),
            }
        )
        .where(is_own | col("hands_over"))
        .withColumn(
            "is_first",
            ~(is_own & (col("gap") <= RESTART_AFTER_SECONDS)).eqNullSafe(True),
        )
    )
    transitions = map_groups(
        chunked,
        "is_first",
        _compute_run_transitions,
        f"{_KEY_SCHEMA}, is_first boolean, effect array<double>",
    )
    ordered_transitions = transitions.repartition("icao24").sortWithinPartitions(
        *_KEY_COLUMNS
    )
    state_schema = ", ".join(
        [_KEY_SCHEMA, *(f"{name} double" for name in _STATE_COLUMNS)]
    )
    boundary_states = map_groups(
        ordered_transitions, "is_first", _propagate_boundary_states, state_schema
    )
    boundary_states = boundary_states.withColumns(
        {CHUNK: col(CHUNK) + 1, "is_first": lit(True)}
    )

    seeded = (
        chunked.where(is_own)
        .drop(IS_OWN, "hands_over")
        .unionByName(boundary_states, allowMissingColumns=True)
    )
    ordered = seeded.repartition("icao24", CHUNK).sortWithinPartitions(*_KEY_COLUMNS)
    schema = "icao24 string, last_contact long, altitude double, climb_rate double"
    return map_groups(ordered, "is_first", _compute_filtered_states, schema)
