"""Load the inputs shared by multiple jobs from a data directory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from frostline.errors import MissingModelError
from frostline.models.predictor import Predictor
from frostline.models.saved import SERVING_MODELS, SavedModels
from frostline.models.service import load_models, resolve_model_folders
from frostline.operators import versions, weather
from frostline.operators.assessment import TripContext
from frostline.operators.lookups import CargoMasterTables
from frostline.sources.tables import has_parquet_table, read_table


def load_shipment_records(
    spark: SparkSession, data_dir: str, only_files: Sequence[str] = ()
) -> DataFrame:
    """Load all shipment versions. CSV records can share an arrival time, so check them for ambiguous versions first."""
    records_df = read_table(spark, data_dir, "shipments", only_files)
    if not has_parquet_table(spark, data_dir, "shipments"):
        versions.require_unambiguous_versions(records_df)
    return records_df


def current_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each shipment."""
    return versions.latest_shipments(load_shipment_records(spark, data_dir))


def load_usable_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest shipment records that are complete and have both inspection results."""
    return versions.get_usable_shipments(load_shipment_records(spark, data_dir))


def current_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each trip."""
    return versions.get_latest_trips(read_table(spark, data_dir, "trips"))


def load_cargo_masters(spark: SparkSession, data_dir: str) -> CargoMasterTables:
    """Load the product, vehicle and packaging master tables."""
    return CargoMasterTables(
        products=read_table(spark, data_dir, "products"),
        vehicles=read_table(spark, data_dir, "vehicles"),
        packaging=read_table(spark, data_dir, "packaging"),
    )


def load_weather_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load weather readings, deduplicated by grid cell and date."""
    return weather.readings(read_table(spark, data_dir, "weather_responses"))


def load_trip_context(spark: SparkSession, data_dir: str) -> TripContext:
    """Load the master tables, routes, weather readings and climate normals used to assess trips."""
    return TripContext(
        cargo=load_cargo_masters(spark, data_dir),
        routes=read_table(spark, data_dir, "routes"),
        readings=load_weather_readings(spark, data_dir),
        normals=read_table(spark, data_dir, "climate_normals"),
    )


def load_saved_models(
    spark: SparkSession, folder: str, model_names: Sequence[str] = SERVING_MODELS
) -> SavedModels:
    """Load the named models from the ``model_trees`` table in ``folder``."""
    if not has_parquet_table(spark, folder, "model_trees"):
        raise MissingModelError(
            f"{folder} has no model_trees table; name a trained bundle as the model folder"
        )
    return SavedModels.load(read_table(spark, folder, "model_trees"), model_names)


def load_serving_models(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> Predictor:
    """Load the classifier and regressor used for scoring.

    ``model_dir`` may contain a trained bundle, a ``model_trees`` table, or releases from ``retrain_and_promote``.
    If it is omitted, the ``model_trees`` table in ``data_dir`` is used.
    """
    return load_models(spark, resolve_model_folders(spark, model_dir or data_dir))
