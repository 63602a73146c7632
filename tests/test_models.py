"""Test estimators against single-machine NumPy references and trained models against held-out data."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from flightlens.models import classifier, endurance, fusion, power, regimes
from flightlens.models.calibration import sigma_clipped_baseline
from flightlens.models.holdout import is_held_out
from flightlens.operators.series import drop_incomplete_samples
from flightlens.plans.joins import GROUP_LIMIT_SETTING
from flightlens.plans.shaping import union_all
from flightlens.queries import sensors
from flightlens.queries.common_sql import (
    ACCEL,
    ATTITUDE,
    BATTERY,
    WINDOWED,
    floor_sql,
    deduplicate_timestamps_sql,
)
from flightlens.sources.fleet import Fleet
from tests.builders import make_arrow_table, configured, make_series_df
from tests.compare import assert_rows_equal, connect


def query_to_pandas(folder: str, sql: str) -> pd.DataFrame:
    return connect(folder).sql(sql).df()


def compute_sigma_clipped_stats(values: np.ndarray) -> tuple:
    inliers, n_iterations = values, 0
    while n_iterations < 10 and np.ptp(inliers) > 0:
        is_inlier = np.abs(inliers - inliers.mean()) <= 2.5 * inliers.std(ddof=1)
        if is_inlier.all():
            break
        inliers = inliers[is_inlier]
        n_iterations = n_iterations + 1
    return (
        len(values),
        len(inliers),
        n_iterations,
        float(inliers.mean()),
        float(inliers.std(ddof=1)) if len(inliers) > 1 else None,
    )


def test_sigma_clipping_matches_numpy(spark, awkward_fleet):
    drone_groups = query_to_pandas(awkward_fleet, f"WITH {ACCEL} FROM accel").groupby(
        "drone_id"
    )
    expected = [
        (drone_id, *compute_sigma_clipped_stats(group.z.to_numpy()))
        for drone_id, group in drone_groups
    ]
    assert_rows_equal(sensors.sigma_clipped_baseline(spark, awkward_fleet), expected)


def test_sigma_clipping_handles_edge_cases_without_broadcasts(
    spark, without_broadcasts
):
    z_by_drone = {
        "one": [3.0],
        "frozen": [0.1] * 7,
        "endless": [0.0] * 40 + [10.0**exponent for exponent in range(14)],
    }
    df = union_all(
        make_series_df(spark, "z", list(enumerate(values)), drone_id)
        for drone_id, values in z_by_drone.items()
    )
    assert_rows_equal(
        sigma_clipped_baseline(df),
        [
            (drone_id, *compute_sigma_clipped_stats(np.array(values)))
            for drone_id, values in z_by_drone.items()
        ],
    )


def test_accelerometer_bias_matches_numpy(spark, awkward_fleet):
    expected = []
    near_1g_pdf = query_to_pandas(
        awkward_fleet,
        f"WITH {ACCEL} FROM accel WHERE sqrt(x * x + y * y + z * z) BETWEEN 8.81 AND 10.81",
    )
    for drone_id, group in near_1g_pdf.groupby("drone_id"):
        samples = group[["x", "y", "z"]].to_numpy()
        bias = np.zeros(3)
        for _ in range(10):
            bias = (
                samples
                - 9.81
                * (samples - bias)
                / np.linalg.norm(samples - bias, axis=1)[:, None]
            ).mean(axis=0)
        rmse = math.sqrt(((np.linalg.norm(samples - bias, axis=1) - 9.81) ** 2).mean())
        if len(group) >= 20:
            expected.append((drone_id, len(group), *bias.tolist(), rmse))
    assert_rows_equal(sensors.accel_calibration(spark, awkward_fleet), expected)


def test_battery_health_fit_matches_numpy(spark, awkward_fleet):
    expected = []
    sql = f"WITH {BATTERY} FROM battery WHERE instant_voltage > 0 AND consumed_energy > 0 AND n_cells > 0"
    for drone_id, group in query_to_pandas(awkward_fleet, sql).groupby("drone_id"):
        design_matrix = np.column_stack(
            [np.ones(len(group)), -group.instant_current, -group.consumed_energy / 1000]
        )
        coefficients, rss, *_ = np.linalg.lstsq(
            design_matrix, group.instant_voltage / group.n_cells
        )
        is_solvable = (
            len(group) >= 10
            and abs(group.instant_current.corr(group.consumed_energy)) <= 0.99
        )
        fit = (
            (*coefficients.tolist(), math.sqrt(rss[0] / len(group)))
            if is_solvable
            else (None,) * 4
        )
        expected.append((drone_id, len(group), *fit))
    assert_rows_equal(sensors.battery_health_fit(spark, awkward_fleet), expected)


def test_fit_planes_returns_nulls_for_small_constant_or_collinear_groups(spark):
    points_by_case = {
        "exact": [(i, i % 3) for i in range(10)],
        "few": [(i, i % 3) for i in range(9)],
        "constant": [(i, 0.1) for i in range(20)],
        "collinear": [(i, 2 * i + i % 2 / 10) for i in range(20)],
    }
    rows = [
        (name, 4.0 - u / 2 + v, float(u), float(v))
        for name, points in points_by_case.items()
        for u, v in points
    ]
    fits = power.fit_planes(
        spark.createDataFrame(rows, ["name", "y", "u", "v"]),
        ["name"],
        *map(F.col, "yuv"),
    )
    unfitted_rows = [
        (name, len(points_by_case[name]), *[None] * 4)
        for name in ("few", "constant", "collinear")
    ]
    assert_rows_equal(
        fits, [("exact", 10, 4.0, -0.5, 1.0, 0.0), *unfitted_rows], tolerance=1e-6
    )


def test_anomaly_scores_match_numpy(spark, awkward_fleet):
    sql = f"""WITH {WINDOWED}
    SELECT drone_id, window_start, model, stddev(x) AS a, stddev(y) AS b, stddev(z) AS c, avg(z) AS d
    FROM windowed LEFT JOIN drones USING (drone_id) GROUP BY ALL HAVING count(*) >= 9"""
    expected = []
    for _, group in query_to_pandas(awkward_fleet, sql).groupby("model", dropna=False):
        centred = (group[list("abcd")] - group[list("abcd")].mean()).to_numpy()
        precision = np.linalg.inv(centred.T @ centred / len(group) + 0.01 * np.eye(4))
        scores = (centred @ precision * centred).sum(axis=1).tolist()
        expected += zip(
            group.drone_id, group.window_start, group.model, scores, strict=True
        )
    assert_rows_equal(sensors.window_anomaly_scores(spark, awkward_fleet), expected)


def test_regime_clustering_converges_and_is_no_worse_than_tertile_baseline(
    spark, sample_fleet
):
    regimes_df = sensors.flight_regimes(spark, sample_fleet)
    sql = f"""WITH {ATTITUDE} SELECT drone_id, {floor_sql(2000)}, sqrt(avg(roll * roll)), sqrt(avg(pitch * pitch))
    FROM attitude GROUP BY ALL HAVING count(*) >= 5"""
    assert_rows_equal(
        regimes_df.select(regimes_df.columns[:4]),
        connect(sample_fleet).sql(sql).fetchall(),
    )

    pdf = regimes_df.toPandas()
    points = pdf[["rms_roll", "rms_pitch"]].to_numpy()
    centroids = (
        pdf.groupby("regime")[["centre_roll", "centre_pitch"]].first().to_numpy()
    )
    assert len(centroids) == 3 and (np.diff(centroids.sum(axis=1)) > 0).all()
    assert (
        np.linalg.norm(points[:, None] - centroids, axis=2).argmin(axis=1) == pdf.regime
    ).all()
    assert (
        np.linalg.norm(
            pdf.groupby("regime")[["rms_roll", "rms_pitch"]].mean() - centroids, axis=1
        ).max()
        < 0.5
    )
    tertiles = np.array_split(points[points.sum(axis=1).argsort()], 3)
    assert ((points - centroids[pdf.regime]) ** 2).sum() <= sum(
        ((t - t.mean(axis=0)) ** 2).sum() for t in tertiles
    )


def test_assign_flight_regimes_handles_single_window(spark):
    hover_df = make_series_df(
        spark, "roll pitch yaw", [(ts_ms, 3, -4, 0) for ts_ms in range(5)]
    )
    assert_rows_equal(
        regimes.assign_flight_regimes(hover_df), [("a", 0, 3.0, 4.0, 0, 3.0, 4.0)]
    )


def compute_roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    is_positive = labels.astype(bool)
    return (scores.rank()[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


def test_classifier_holdout_auc_is_comparable_to_z_range_baseline(spark, data_root):
    folder = str(data_root / "sf0.1")
    sql = f"""WITH {WINDOWED}
    FROM (SELECT drone_id, window_start, max(z) - min(z) AS swing FROM windowed GROUP BY ALL HAVING count(*) >= 2)
    LEFT JOIN (SELECT drone_id, {floor_sql(2000)} AS window_start, arg_max(is_bump, review_id) AS verdict
               FROM bump_reviews WHERE is_bump IS NOT NULL GROUP BY ALL) USING (drone_id, window_start)"""
    pdf = (
        sensors.bump_classifier(spark, folder)
        .toPandas()
        .merge(query_to_pandas(folder, sql), how="outer", validate="1:1")
    )
    assert pdf.label.astype("boolean").equals(pdf.verdict.astype("boolean"))
    assert (
        pdf.score.between(0, 1).all()
        and (pdf.held_out == (pdf.window_start % 6000 == 0)).all()
    )
    holdout_pdf = pdf[pdf.held_out & pdf.label.notna()]
    assert (
        compute_roc_auc(holdout_pdf.label, holdout_pdf.score)
        >= compute_roc_auc(holdout_pdf.label, holdout_pdf.swing) - 0.01
    )


def test_holdout_labels_do_not_leak_into_classifier(spark, sample_fleet, tmp_path):
    fleet = Fleet(spark, sample_fleet)
    reviews = fleet.table("bump_reviews")
    flipped_reviews = reviews.withColumn(
        "is_bump", F.col("is_bump") != is_held_out("ts_ms")
    )
    baseline_df, perturbed_df = (
        classifier.train_and_score(
            fleet.accelerations(), labels, str(tmp_path / name)
        ).drop("label")
        for name, labels in (("honest", reviews), ("misled", flipped_reviews))
    )
    assert_rows_equal(baseline_df, perturbed_df)


def test_current_draw_model_outperforms_linear_baseline_on_holdout(spark, sample_fleet):
    sql = f"""WITH {BATTERY},
    command AS (FROM command_samples WHERE isfinite(roll) AND isfinite(pitch) AND isfinite(yaw) AND isfinite(thrust))
    SELECT DISTINCT b.seq, thrust, b.ts_ms // 2000 % 3 = 0 AS held_out, model
    FROM battery b ASOF JOIN {deduplicate_timestamps_sql("command")} c ON b.drone_id = c.drone_id AND b.ts_ms >= c.ts_ms
    LEFT JOIN drones d ON d.drone_id = b.drone_id WHERE b.ts_ms - c.ts_ms <= 1000"""
    expected_pdf = query_to_pandas(sample_fleet, sql)
    pdf = (
        sensors.current_draw_model(spark, sample_fleet)
        .toPandas()
        .merge(expected_pdf, how="outer")
    )
    assert len(pdf) == len(expected_pdf) and np.isfinite(pdf.predicted_current).all()
    for _, group in pdf.groupby("model", dropna=False):
        train_pdf = group[~group.held_out]
        pdf.loc[group.index, "line"] = np.polyval(
            np.polyfit(train_pdf.thrust, train_pdf.instant_current, 1), group.thrust
        )
    holdout_pdf = pdf[pdf.held_out]
    mae = (
        holdout_pdf[["predicted_current", "line"]]
        .sub(holdout_pdf.instant_current, axis=0)
        .abs()
        .mean()
    )
    assert mae.predicted_current < mae.line


def test_holdout_targets_do_not_leak_into_current_draw_model(spark, awkward_fleet):
    fleet = Fleet(spark, awkward_fleet)
    battery = fleet.samples("battery_samples")
    perturbed_current = F.when(is_held_out("ts_ms"), 999.0).otherwise(
        battery.instant_current
    )
    perturbed_battery = battery.withColumn("instant_current", perturbed_current)
    baseline_df, perturbed_df = (
        power.predict_current_draw(
            samples, fleet.samples("command_samples"), fleet.drones()
        ).drop("instant_current")
        for samples in (battery, perturbed_battery)
    )
    assert_rows_equal(baseline_df, perturbed_df)


def remaining_seconds(spark, *readings) -> list[float]:
    """Predict a 2000 mAh drone's remaining flight time at each (seconds, cell volts, amperes, mAh used) reading."""
    battery_rows = [
        (t, "a", 1000 * t, volts, amperes, 1.0, 1.0, used_mah, 1)
        for t, volts, amperes, used_mah in readings
    ]
    tables = {
        "battery_samples": battery_rows,
        "command_samples": [],
        "drones": [("a", None, None, 2000, None, None, None)],
    }
    predictions = endurance.remaining_flight_time(
        *(spark.createDataFrame(make_arrow_table(*table)) for table in tables.items())
    )
    return [row.remaining_seconds for row in predictions.sort("ts_ms").collect()]


def test_remaining_time_ignores_future_samples_and_decreases_at_low_voltage(spark):
    # At 12 A, the 1200 mAh above the reserve and the 0.522 V above the warning threshold each last 360 s.
    early_readings = [(0, 4.1, 12.0, 400.0), (1, 0.0, 12.0, 0.0)]
    later_readings = [
        (100, 3.587, 12.0, 400.0),
        (101, 3.49, 30.0, 400.0),
        (200, 0.0, 12.0, 0.0),
    ]
    assert remaining_seconds(spark, *early_readings) == pytest.approx([360, 360])
    assert remaining_seconds(spark, *early_readings, *later_readings) == pytest.approx(
        [360, 360, 60, 0, 0]
    )


def test_remaining_time_error_is_within_tolerance_on_long_flights(spark, data_root):
    folder = data_root / "sf0.1"
    battery, commands = (
        spark.read.parquet(f"{folder}/endurance_{name}.parquet")
        for name in ("battery", "command")
    )
    drones = Fleet(spark, str(folder)).drones()
    predictions = endurance.remaining_flight_time(
        drop_incomplete_samples(battery), drop_incomplete_samples(commands), drones
    )
    pdf = (
        predictions.select("seq", "remaining_seconds")
        .join(battery.distinct(), "seq")
        .toPandas()
    )
    pdf = pdf.merge(drones.toPandas(), how="left").sort_values(["drone_id", "ts_ms"])

    is_low = (pdf.instant_voltage / pdf.n_cells).between(1, 3.5) | (
        pdf.consumed_energy > 0.8 * pdf.capacity_mah
    )
    flight_id = ((pdf.ts_ms.diff().abs() > 60_000) | (pdf.instant_current < 1)).cumsum()
    actual_seconds = (
        pdf.ts_ms.where(is_low).groupby(flight_id).transform("min") - pdf.ts_ms
    ) / 1000
    relative_errors = (pdf.remaining_seconds / actual_seconds - 1).abs()[
        actual_seconds > 60
    ]
    assert (
        len(relative_errors) > 5000
        and relative_errors.groupby(pdf.capacity_mah.isna()).median().max() < 0.25
    )


def test_remaining_time_is_predicted_for_every_complete_sample(spark, awkward_fleet):
    pdf = sensors.remaining_flight_time(spark, awkward_fleet).toPandas()
    assert sorted(pdf.seq) == sorted(
        set(query_to_pandas(awkward_fleet, f"WITH {BATTERY} FROM battery").seq)
    )
    assert (pdf.remaining_seconds >= 0).all() and np.isfinite(
        pdf.remaining_seconds
    ).all()


def test_fusion_reconstructs_masked_attitudes(spark, sample_fleet):
    fleet = Fleet(spark, sample_fleet)
    is_masked = F.pmod("ts_ms", F.lit(8000)) >= 4000
    fused_df = fusion.fuse_attitude(
        fleet.accelerations(),
        fleet.samples("gyro_samples"),
        fleet.attitudes().where(~is_masked),
    )
    pdf = fused_df.toPandas().sort_values("ts_ms")
    assert sorted(pdf.seq) == sorted(
        set(query_to_pandas(sample_fleet, f"WITH {ACCEL} FROM accel").seq)
    )
    assert np.isfinite(pdf.select_dtypes("float")).all(axis=None)

    def join_nearest_attitude(estimates, attitudes, suffix, **kwargs):
        attitudes_pdf = attitudes.drop("seq").toPandas().sort_values("ts_ms")
        asof_options = {"by": "drone_id", "direction": "nearest", **kwargs}
        return pd.merge_asof(
            estimates, attitudes_pdf, "ts_ms", suffixes=("", suffix), **asof_options
        )

    eval_pdf = join_nearest_attitude(
        pdf[pdf.source == "fused"],
        fleet.attitudes().where(is_masked),
        "_true",
        tolerance=15,
    )
    eval_pdf = join_nearest_attitude(
        eval_pdf, fleet.attitudes().where(~is_masked), "_held"
    ).dropna()
    assert len(eval_pdf) > 500
    for angle in ("roll", "pitch", "yaw"):
        errors = eval_pdf[[angle, f"{angle}_held"]].sub(
            eval_pdf[f"{angle}_true"], axis=0
        )
        fused_mae, baseline_mae = ((errors + 180) % 360 - 180).abs().mean()
        assert fused_mae < min(2.0, baseline_mae / 3)


@pytest.mark.parametrize("group_limit", ["1000", "3"])
def test_fusion_falls_back_to_gravity_without_gyro_or_attitude_samples(
    spark, group_limit
):
    tilted_accel_df = make_series_df(
        spark,
        "x y z",
        [(ts_ms, 0, -9.81 / 2, -9.81 * math.sqrt(3) / 2) for ts_ms in [0, 50] * 5],
    )
    empty_dfs = make_series_df(
        spark, "roll_rate pitch_rate yaw_rate", []
    ), make_series_df(spark, "roll pitch yaw", [])
    with configured(spark, {GROUP_LIMIT_SETTING: group_limit}):
        fused_df = fusion.fuse_attitude(tilted_accel_df, *empty_dfs)
    assert_rows_equal(
        fused_df.drop("seq", "drone_id", "ts_ms"),
        [(30.0, 0.0, 0.0, "gravity", 0.0, 0.0, -9.81)] * 10,
    )


def test_fusion_output_is_independent_of_group_limit(spark, sample_fleet):
    expected = sensors.attitude_fusion(spark, sample_fleet).collect()
    with configured(spark, {GROUP_LIMIT_SETTING: "1"}):
        assert_rows_equal(sensors.attitude_fusion(spark, sample_fleet), expected)


@pytest.mark.parametrize("measured_ms", [[0], [0, 300_000], [300_000], []])
def test_heading_tracks_gyroscope_across_five_minute_attitude_gap(spark, measured_ms):
    def compute_heading(ts_ms):
        return (120 * bool(measured_ms) + 2 * ts_ms / 1000 + 180) % 360 - 180

    timestamps = range(0, 300_001, 500)
    level_accel_df = make_series_df(
        spark, "x y z", [(ts_ms, 0, 0, -9.81) for ts_ms in timestamps]
    )
    gyro_df = make_series_df(
        spark,
        "roll_rate pitch_rate yaw_rate",
        [(ts_ms, ts_ms % 3 * 1e-6, 0, 2) for ts_ms in timestamps],
    )
    attitude_df = make_series_df(
        spark,
        "roll pitch yaw",
        [(ts_ms, 0, 0, compute_heading(ts_ms)) for ts_ms in [-60_001, *measured_ms]],
    )
    pdf = fusion.fuse_attitude(level_accel_df, gyro_df, attitude_df).toPandas()
    assert (
        len(pdf) == len(timestamps)
        and ((pdf.yaw - compute_heading(pdf.ts_ms) + 180) % 360 - 180).abs().max()
        < 0.01
    )
