"""Test jobs on small synthetic inputs against hand-calculated results."""

import math
from datetime import date

import pytest

from frostline.catalog import JOBS
from tests.support import SIMPLE_MODELS, VALID_SHIPMENT, append_to_tables, shipment, utc

MILK = {
    "product_category": "Milk & Dairy",
    "base_shelf_life_hr": 50.0,
    "sensitivity": 0.5,
}
DAY = date(2025, 3, 10)
SLOW = {"transit_duration_hr": 30.0}


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a job on the given tables with SIMPLE_MODELS and returns its sorted rows."""

    def run_job(job: str, *args, **tables) -> list[tuple]:
        data_dir = append_to_tables(
            tmp_path / "data", model_trees=SIMPLE_MODELS, **tables
        )
        return sorted(map(tuple, JOBS[job](spark, data_dir, *args).collect()))

    return run_job


def close(*rows):
    return [pytest.approx(row) for row in rows]


def upload(line_no: int, **overrides) -> dict:
    metadata = {
        "batch_id": 1,
        "line_no": line_no,
        "uploaded_at": utc(2026, 3, 1),
        "consignment_ref": f"C{line_no}",
    }
    return VALID_SHIPMENT | metadata | overrides


def response(
    response_id: int, lat: float, lon: float, temperature: object, humidity: float = 50
) -> dict:
    daily_json = f'{{"temperature_2m_mean": [{temperature}], "relative_humidity_2m_mean": [{humidity}]}}'
    metadata = {
        "lat": lat,
        "lon": lon,
        "date": DAY,
        "fetched_at": utc(2025, 3, response_id),
    }
    return {"response_id": response_id, "body": f'{{"daily": {daily_json}}}'} | metadata


def make_inbox_file(file_id: int, kind: str, *lines: str) -> dict:
    metadata = {"file_name": "loads.csv", "received_at": utc(2025, 3, file_id)}
    return {"file_id": file_id, "kind": kind, "content": "\r\n".join(lines)} | metadata


def make_csv_line(columns: list[str], **overrides) -> str:
    return ",".join(str((VALID_SHIPMENT | overrides)[column]) for column in columns)


def test_label_contradictions_at_class_boundaries(run):
    cases = [
        (14.9, "Medium"),
        (15.0, "Medium"),
        (15.0, "High"),
        (39.9, "Low"),
        (40.0, "Low"),
        (1.0, "low"),
    ]
    shipments = [
        shipment(
            i,
            base_shelf_life_hr=100.0,
            remaining_shelf_life_hr=hours,
            spoilage_risk=label,
        )
        for i, (hours, label) in enumerate(cases)
    ]
    actual = run("label_contradictions", shipments=shipments)
    assert [(row[0], row[-1]) for row in actual] == [
        (0, "High"),
        (2, "Medium"),
        (3, "Medium"),
    ]


def test_alert_threshold_is_inclusive(run):
    # The predicted high-risk probability is 0.75 for slow shipments and 0.25 for the rest.
    cases = [
        ("High", SLOW),
        ("High", SLOW),
        ("Low", SLOW),
        ("High", {}),
        ("Medium", {}),
    ]
    shipments = [
        shipment(i, spoilage_risk=label, **overrides)
        for i, (label, overrides) in enumerate(cases)
    ]
    assert run("alert_threshold_tradeoff", 8, shipments=shipments) == close(
        *((step / 8, 3, 0, 2, 3 / 5, 1.0) for step in (1, 2)),
        *((step / 8, 2, 1, 1, 2 / 3, 2 / 3) for step in (3, 4, 5, 6)),
        (7 / 8, 0, 3, 0, 0.0, 0.0),
    )


def test_risk_reduction_uses_lowest_quality_equipment_as_baseline(run):
    cases = [
        ("Cart", "High"),
        ("Cart", "Low"),
        ("Van", "High"),
        *[("Van", "Low")] * 4,
        ("Sledge", "High"),
    ]
    actual = run(
        "equipment_risk_reduction",
        shipments=[
            shipment(i, vehicle_type=vehicle, spoilage_risk=label)
            for i, (vehicle, label) in enumerate(cases)
        ],
        vehicles=[
            {"vehicle_type": "Van", "control_quality": 0.9},
            {"vehicle_type": "Cart", "control_quality": 0.1},
        ],
        packaging=[{"packaging_quality": "Standard", "pack_quality": 0.5}],
    )
    assert [(row[1], *row[3:]) for row in actual] == close(
        ("Cart", 2, 0.5, 0.5, 0.0), ("Van", 5, 0.2, 0.5, 0.6)
    )


def test_excursion_profile_uses_inclusive_temperature_bounds(run):
    temperatures = [11.0, 8.0, 2.0, 1.0, None]
    shipments = [
        shipment(i, effective_transit_temp_c=value)
        for i, value in enumerate(temperatures)
    ]
    assert [row[2:] for row in run("excursion_profile", shipments=shipments)] == [
        (1, 1, 2, 1, 1.0, 3.0)
    ]


def test_shelf_life_loss_is_broken_down_by_cause(run):
    shipments = [
        shipment(1),
        shipment(
            2, transit_duration_hr=21.0, temp_excursion_hours=4.0, humidity_pct=85.0
        ),
    ]
    # Shipment 2 loses 4 * 0.5 * 3 = 6 hours to temperature excursions and 2 / 100 * 0.5 * 50 = 0.5 to humidity.
    actual = run("shelf_life_loss_by_cause", shipments=shipments, products=[MILK])
    assert actual == close(("Milk & Dairy", 2, 16.0, 3.0, 0.25))


def test_computes_model_error_metrics_per_segment(run):
    cases = [
        ("Low", 32.0, {}),
        ("High", 6.0, {}),
        ("Medium", 10.0, SLOW),
        ("High", 4.0, SLOW),
    ]
    shipments = [
        shipment(i, spoilage_risk=label, remaining_shelf_life_hr=hours, **overrides)
        for i, (label, hours, overrides) in enumerate(cases)
    ]
    actual = run("model_quality_by_segment", shipments=shipments)
    assert actual == close(
        ("Milk & Dairy", "2025-03", 4, 0.5, 1, 1, 0.0, (2 + 24 + 3 + 3) / 4)
    )


def test_compares_regressor_with_formula_and_mean_baselines(run):
    # The formula predicts 48 - 11 = 37 and 48 - 30 - 6 = 12, the model predicts 30 and 7, and the mean is 23.
    shipments = [
        shipment(1),
        shipment(2, temp_excursion_hours=4.0, remaining_shelf_life_hr=9.0, **SLOW),
    ]
    actual = run("formula_baseline_errors", shipments=shipments, products=[MILK])
    assert actual == close(("Milk & Dairy", 2, 1.5, 4.5, 14.0))


def test_drift_report_compares_monthly_uploads_with_seasonal_baseline(run):
    # The deciles are 10 to 90 km. The March baseline has 10 and 20 km; its uploads fall in the 10 and 100 km bins.
    history = [
        shipment(i, distance_km=10.0 * i, date=date(2025, 3 if i <= 2 else 4, 1))
        for i in range(1, 11)
    ]
    uploads = [
        upload(1, distance_km=10.0),
        upload(2, distance_km=101.0, vehicle_type="Sledge"),
    ]
    actual = run(
        "upload_drift_report",
        shipments=history,
        batch_rows=[*uploads, upload(3, uploaded_at=utc(2026, 5, 1))],
    )
    metrics = {row[:2]: row[2:] for row in actual}
    half_shift_psi = 2 * (0.5 - 0.0001) * math.log(0.5 / 0.0001)
    assert len(metrics) == 2 * 13
    assert metrics["2026-03", "distance_km"] == pytest.approx((2, 2, half_shift_psi, 1))
    assert metrics["2026-03", "vehicle_type"] == pytest.approx(
        (2, 2, half_shift_psi / 2 + 0.5 * math.log(2), 1)
    )
    assert metrics["2026-03", "humidity_pct"] == (2, 2, 0.0, 0)
    assert metrics["2026-05", "distance_km"] == (1, 0, None, 1)
