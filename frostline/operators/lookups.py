"""Enrich loads with master data. A null or unmatched join key leaves that lookup's columns null.

Small master tables are broadcast after a size check. Tables that grow with the data, such as routes, get no
broadcast hint: once they are large, the join shuffles and skew is handled by salting or adaptive query execution (AQE).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, when

from frostline.operators.skew import (
    estimate_size_bytes,
    is_auto_broadcast,
    salted_join,
    session_splits_hot_keys,
)
from frostline.schemas import ROUTE

MAX_BROADCAST_BYTES = 8 * 2**20


@dataclass(frozen=True)
class CargoMasterTables:
    """The product, vehicle and packaging master tables."""

    products: DataFrame
    vehicles: DataFrame
    packaging: DataFrame


def broadcast_if_small(master_table: DataFrame) -> DataFrame:
    """Add a broadcast hint if the table's size is known and at most ``MAX_BROADCAST_BYTES``."""
    return (
        broadcast(master_table)
        if estimate_size_bytes(master_table) <= MAX_BROADCAST_BYTES
        else master_table
    )


def lookup_salted(
    facts: DataFrame,
    lookup_table: DataFrame,
    join_keys: Sequence[str],
    salt_columns: Sequence[str],
) -> DataFrame:
    """Left-join a table with one row per key, salting unless it is auto-broadcast, to avoid skew under any session config."""
    if is_auto_broadcast(lookup_table):
        return facts.join(lookup_table, list(join_keys), "left")
    return salted_join(facts, lookup_table, join_keys, salt_columns, "left")


def is_aqe_skew_join_enabled(facts: DataFrame) -> bool:
    """Return whether AQE skew join handling applies to ``facts``.

    Always false for streaming DataFrames, since AQE is disabled for stateful streaming queries.
    """
    return session_splits_hot_keys(facts.sparkSession) and not facts.isStreaming


def lookup_adaptive(
    facts: DataFrame,
    lookup_table: DataFrame,
    join_keys: Sequence[str],
    salt_columns: Sequence[str],
) -> DataFrame:
    """Like ``lookup_salted``, but skip its second pass over ``facts`` when AQE handles the skew."""
    if is_aqe_skew_join_enabled(facts):
        return facts.join(lookup_table, list(join_keys), "left")
    return lookup_salted(facts, lookup_table, join_keys, salt_columns)


def lookup_aggregated(
    facts: DataFrame,
    aggregated: DataFrame,
    join_keys: Sequence[str],
    salt_columns: Sequence[str],
) -> DataFrame:
    """Apply ``lookup_adaptive`` to a table that has just been aggregated to one row per key.

    AQE splits a skewed partition only if both join sides come directly from a shuffle. A side that is
    already partitioned by the join keys would skip its shuffle and pin the hot key to one task, so it is
    rebalanced first. The salted join reuses that partitioning, so it is preserved in that case.
    """
    return lookup_adaptive(
        facts,
        aggregated.hint("rebalance") if is_aqe_skew_join_enabled(facts) else aggregated,
        join_keys,
        salt_columns,
    )


def with_product(loads: DataFrame, products: DataFrame) -> DataFrame:
    """Add the product's base shelf life, safe temperature range and sensitivity."""
    return loads.join(broadcast_if_small(products), "product_category", "left")


def with_equipment(
    loads: DataFrame, vehicles: DataFrame, packaging: DataFrame
) -> DataFrame:
    """Add ``control_quality`` and ``pack_quality``."""
    loads_with_vehicle = loads.join(
        broadcast_if_small(vehicles), "vehicle_type", "left"
    )
    return loads_with_vehicle.join(
        broadcast_if_small(packaging), "packaging_quality", "left"
    )


def with_cargo(loads: DataFrame, master_tables: CargoMasterTables) -> DataFrame:
    """Add the product's limits and both equipment coefficients."""
    return with_equipment(
        with_product(loads, master_tables.products),
        master_tables.vehicles,
        master_tables.packaging,
    )


def with_route(
    loads: DataFrame, routes: DataFrame, id_column: str = "trip_id"
) -> DataFrame:
    """Add ``distance_km`` and the route midpoint (``mid_lat``, ``mid_lon``), which is null if any coordinate is missing.

    The join is salted on ``id_column`` to distribute a hot route's loads across tasks.
    """
    mid_lat = (col("origin_lat") + col("dest_lat")) / 2
    mid_lon = (col("origin_lon") + col("dest_lon")) / 2
    midpoints = routes.select(
        *ROUTE,
        "distance_km",
        when(mid_lon.isNotNull(), mid_lat).alias("mid_lat"),
        when(mid_lat.isNotNull(), mid_lon).alias("mid_lon"),
    )
    return lookup_salted(loads, midpoints, ROUTE, [id_column])
