"""Smooth barometric altitude traces."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlens.functions.clock import SECOND_MS
from flightlens.operators.carry import propagate_slice_state
from flightlens.operators.series import deduplicate_samples
from flightlens.operators.slices import SLICE, has_skewed_slice, assign_ordered_slices
from flightlens.schemas import FLIGHT_GAP_MS, SAMPLE_ID


def _group_samples_by_minute(barometer: DataFrame, is_skewed: bool) -> DataFrame:
    """Collect each drone's samples into a sorted ``trace`` per minute. A trace never spans two flights."""
    sliced = assign_ordered_slices(barometer, FLIGHT_GAP_MS, is_skewed).where(
        F.col(SLICE).isNotNull()
    )
    trace = F.sort_array(F.collect_list(F.struct("ts_ms", "seq", "altitude")))
    return sliced.groupBy("drone_id", SLICE).agg(trace.alias("trace"))


def _summarize_kalman_trace(trace: Column, noise: float, drift: float) -> Column:
    """Express the filter state after a trace as a function of the true altitude h at the trace's start.

    The final estimate is ``gain * h + offset``, with ``variance``. The trace's information about h is
    given by ``weight`` (an inverse variance) and ``evidence`` (that weight times its estimate of h). See
    Särkkä and García-Fernández, "Temporal Parallelization of Bayesian Smoothers" (2021).
    """

    def build_state(**fields: Column) -> Column:
        return F.struct(*(field.alias(name) for name, field in fields.items()))

    def update_state(acc: Column, sample: Column) -> Column:
        predicted_var = (
            acc["variance"] + drift * (sample["ts_ms"] - acc["last_ms"]) / SECOND_MS
        )
        innovation_var = predicted_var + noise
        innovation = sample["altitude"] - acc["offset"]
        return build_state(
            last_ms=sample["ts_ms"],
            gain=acc["gain"] * noise / innovation_var,
            offset=acc["offset"] + innovation * predicted_var / innovation_var,
            variance=predicted_var * noise / innovation_var,
            evidence=acc["evidence"] + acc["gain"] * innovation / innovation_var,
            weight=acc["weight"] + acc["gain"] * acc["gain"] / innovation_var,
        )

    zero = F.lit(0.0)
    initial = build_state(
        last_ms=trace[0]["ts_ms"],
        gain=F.lit(1.0),
        offset=zero,
        variance=zero,
        evidence=zero,
        weight=zero,
    )
    return F.aggregate(trace, initial, update_state).withField(
        "first_ms", trace[0]["ts_ms"]
    )


def _propagate_minute_state(
    state: tuple | None, summary: dict, drift: float
) -> tuple[dict, tuple]:
    """Return the prior at a minute's first sample (zero weight for a new flight) and the minute's final state."""
    response = summary["response"]
    prior = 0.0
    prior_weight = 0.0
    if state is not None:
        last_ms, estimate, variance = state
        if response["first_ms"] - last_ms <= FLIGHT_GAP_MS:
            prior = estimate
            prior_weight = 1 / (
                variance + drift * (response["first_ms"] - last_ms) / SECOND_MS
            )
    weight = prior_weight + response["weight"]
    estimate = (
        response["gain"] * (prior_weight * prior + response["evidence"]) / weight
        + response["offset"]
    )
    variance = response["gain"] ** 2 / weight + response["variance"]
    return {"prior": prior, "prior_weight": prior_weight}, (
        response["last_ms"],
        estimate,
        variance,
    )


def _filter_minutes(
    batches: Iterator[pa.RecordBatch], noise: float, drift: float
) -> Iterator[pa.RecordBatch]:
    """Run the Kalman filter from known priors, vectorizing each step across all minutes in a batch."""
    for batch in batches:
        samples = batch["trace"].flatten()
        lengths = batch["trace"].value_lengths().to_numpy()
        times = samples.field("ts_ms").to_numpy()
        altitudes = samples.field("altitude").to_numpy()
        estimates = np.empty(len(samples))
        variances = np.empty(len(samples))
        end_offsets = np.cumsum(lengths)
        idx = end_offsets - lengths
        prior = batch["prior"].to_numpy()
        weight = batch["prior_weight"].to_numpy()
        while len(idx):
            kalman_gain = 1 / (1 + noise * weight)
            estimates[idx], variances[idx] = (
                prior + kalman_gain * (altitudes[idx] - prior),
                kalman_gain * noise,
            )
            has_next = idx + 1 < end_offsets
            idx = idx[has_next] + 1
            end_offsets = end_offsets[has_next]
            prior = estimates[idx - 1]
            weight = 1 / (
                variances[idx - 1] + drift * (times[idx] - times[idx - 1]) / SECOND_MS
            )
        drone_ids = batch["drone_id"].take(np.repeat(np.arange(len(batch)), lengths))
        columns = [
            samples.field("seq"),
            drone_ids,
            samples.field("ts_ms"),
            pa.array(estimates),
            pa.array(variances),
        ]
        yield pa.record_batch(columns, names=[*SAMPLE_ID, "estimate", "variance"])


def filter_altitude(
    barometer: DataFrame, noise: float = 0.25, drift: float = 1.0
) -> DataFrame:
    """Apply a Kalman filter to each flight, returning the running altitude ``estimate`` and ``variance``.

    ``noise`` is the measurement variance in m², and ``drift`` is the process variance per second.
    Altitudes of exactly 0 are dropped as sensor glitches. Each estimate uses the flight's full history,
    even though minutes are filtered in parallel: see ``operators.carry``.
    """
    samples = deduplicate_samples(
        barometer.where(F.col("altitude") != 0).select(*SAMPLE_ID, "altitude")
    )
    traces = _group_samples_by_minute(
        samples, has_skewed_slice(barometer, FLIGHT_GAP_MS)
    )
    summaries = traces.select(
        "drone_id",
        SLICE,
        _summarize_kalman_trace(F.col("trace"), noise, drift).alias("response"),
    )
    priors = propagate_slice_state(
        summaries,
        partial(_propagate_minute_state, drift=drift),
        "prior DOUBLE, prior_weight DOUBLE",
    )
    return traces.join(priors, ["drone_id", SLICE]).mapInArrow(
        partial(_filter_minutes, noise=noise, drift=drift),
        "seq BIGINT, drone_id STRING, ts_ms BIGINT, estimate DOUBLE, variance DOUBLE",
    )
