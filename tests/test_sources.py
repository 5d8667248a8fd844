"""Tests for reading input tables in each supported format and for lossless CSV export."""

import itertools
import math
from datetime import date

import pytest
from pyspark.sql.functions import spark_partition_id

from frostline.errors import (
    KeyViolationError,
    MissingInputError,
    MissingModelError,
    TooLargeError,
)
from frostline.models import saved
from frostline.plans import inputs
from frostline.plans.reports import risk_distribution, route_wise_risk
from frostline.schemas import SCORING_SCHEMA, SHIPMENT_SCHEMA
from frostline.sources import csv_files
from frostline.sources.tables import (
    SPLITTABLE_CSV_SETTING,
    STANDARD_MASTERS_SETTING,
    compute_input_fingerprint,
    read_table,
)
from tests.support import (
    assert_same_rows,
    read_csv_rows,
    append_to_tables,
    make_dataframe,
    shipment,
    read_table_rows,
)


def test_shipments_csv_round_trip_is_lossless(spark, tmp_path):
    names = [
        *map("".join, itertools.product(' ,"\\\n\r\t#é', repeat=3)),
        "null",
        "\\N",
        "\0",
        "x" * 50_000,
    ]
    distances = itertools.cycle(
        [0.1 + 0.2, 5e-324, 1.7976931348623157e308, -1e-7, 1e7, math.pi, None]
    )
    dates = itertools.cycle(
        [date(1, 1, 1), date(1582, 10, 10), date(9999, 12, 31), None]
    )
    rows = [
        shipment(
            2**63 - 1 - i,
            origin=name,
            spoilage_risk=name,
            distance_km=next(distances),
            date=next(dates),
        )
        for i, name in enumerate(names)
    ]
    shipments_df = make_dataframe(spark, "shipments", rows).select(
        *SHIPMENT_SCHEMA.names
    )
    csv_files.write_shipments(shipments_df, str(tmp_path / "out"))

    actual = (
        csv_files.read_shipments(spark, str(tmp_path / "out"))
        .toArrow()
        .sort_by("shipment_id")
    )
    assert (
        actual.to_pylist() == shipments_df.toArrow().sort_by("shipment_id").to_pylist()
    )
    csv_rows = read_csv_rows(tmp_path / "out")
    assert list(csv_rows[0]) == SHIPMENT_SCHEMA.names
    assert sorted(row["origin"] for row in csv_rows) == sorted(names)


def test_export_overwrites_previous_output(spark, tmp_path):
    for count in (20, 1):
        csv_files.write_shipments(
            make_dataframe(spark, "shipments", map(shipment, range(count))),
            str(tmp_path / "out"),
        )
    assert len(read_csv_rows(tmp_path / "out")) == 1


def test_scoring_batch_matches_columns_by_name_and_keeps_extra_columns(spark, tmp_path):
    header = ["sender's ref.", *reversed(SCORING_SCHEMA.names)]
    (tmp_path / "upload.csv").write_text(
        ",".join(header) + "\r\nX-1,48,n/a" + "," * 12 + "Alder\r\n"
    )
    (row,) = csv_files.read_scoring_batch(spark, str(tmp_path / "upload.csv")).collect()
    non_null_values = {
        "origin": "Alder",
        "base_shelf_life_hr": 48.0,
        "sender's ref.": "X-1",
    }
    assert row.asDict() == dict.fromkeys(SCORING_SCHEMA.names) | non_null_values


def test_shipments_table_can_be_read_from_csv(spark, sample_dir, tmp_path):
    csv_files.write_shipments(
        inputs.current_shipments(spark, sample_dir), str(tmp_path / "shipments.csv")
    )
    assert_same_rows(
        route_wise_risk(spark, str(tmp_path)), route_wise_risk(spark, sample_dir)
    )


def test_large_csv_is_split_across_partitions_when_enabled(spark, configure, tmp_path):
    shipments_df = make_dataframe(
        spark,
        "shipments",
        (shipment(i, origin='Port "X", North') for i in range(3_000)),
    )
    csv_files.write_shipments(shipments_df.coalesce(1), str(tmp_path / "shipments.csv"))
    configure(
        {"spark.sql.files.maxPartitionBytes": "64k", SPLITTABLE_CSV_SETTING: "true"}
    )
    actual_df = read_table(spark, str(tmp_path), "shipments")
    assert actual_df.select(spark_partition_id()).distinct().count() > 3
    assert_same_rows(actual_df.drop("received_at"), shipments_df.drop("received_at"))


def test_conflicting_duplicates_in_csv_raise_key_violation(spark, tmp_path):
    rows = [shipment(6), shipment(6), shipment(7), shipment(7, spoilage_risk="High")]
    csv_files.write_shipments(
        make_dataframe(spark, "shipments", rows).coalesce(1),
        str(tmp_path / "shipments.csv"),
    )
    with pytest.raises(KeyViolationError, match="such as: 7$"):
        risk_distribution(spark, str(tmp_path))


def test_falls_back_to_standard_master_data_only_when_enabled(
    spark, configure, tmp_path
):
    with pytest.raises(
        MissingInputError, match=f"no table products; set {STANDARD_MASTERS_SETTING}"
    ):
        read_table(spark, str(tmp_path), "products")
    configure({STANDARD_MASTERS_SETTING: "true"})
    assert read_table(spark, str(tmp_path), "products").count() == 8


def test_errors_name_missing_tables_and_columns(spark, tmp_path):
    with pytest.raises(MissingInputError, match="no table trips"):
        read_table(spark, str(tmp_path), "trips")
    make_dataframe(spark, "shipments", [shipment(1)]).drop(
        "humidity_pct"
    ).write.parquet(str(tmp_path / "shipments.parquet"))
    with pytest.raises(MissingInputError, match="lacks the columns humidity_pct"):
        read_table(spark, str(tmp_path), "shipments")
    (tmp_path / "routes.csv").write_text("origin,destination\nAlder,Birch\n")
    with pytest.raises(MissingInputError, match="lacks the columns origin_lat"):
        read_table(spark, str(tmp_path), "routes")


def test_error_names_missing_model(spark, awkward_dir, tmp_path):
    with pytest.raises(MissingModelError, match="no model_trees"):
        inputs.load_serving_models(spark, str(tmp_path))
    append_to_tables(
        tmp_path,
        model_trees=[
            row
            for row in read_table_rows(awkward_dir, "model_trees")
            if "risk" in row["model"]
        ],
    )
    with pytest.raises(MissingModelError, match="life_boosted"):
        inputs.load_serving_models(spark, awkward_dir, model_dir=str(tmp_path))


def test_rejects_models_too_large_to_broadcast(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr(saved, "MAX_NODES", 10)
    with pytest.raises(TooLargeError):
        inputs.load_serving_models(spark, awkward_dir)


def test_fingerprint_changes_only_when_input_tables_change(spark, tmp_path):
    initial_fingerprint = compute_input_fingerprint(
        spark, append_to_tables(tmp_path, shipments=[shipment(1)])
    )
    (tmp_path / "notes.txt").write_text("not a table")
    assert compute_input_fingerprint(spark, str(tmp_path)) == initial_fingerprint
    assert (
        compute_input_fingerprint(
            spark, append_to_tables(tmp_path, shipments=[shipment(2)])
        )
        != initial_fingerprint
    )
