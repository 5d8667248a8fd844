"""Reroute loads that would spoil on their planned route to a closer hub."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    get,
    least,
    lit,
    sort_array,
    struct,
    try_divide,
    when,
)

from frostline.operators.lookups import lookup_salted
from frostline.operators.versions import top_n_per_key
from frostline.runtime import materialize

# Fixed stop time per trip, independent of distance.
STOP_HOURS = 3.0


def with_nearest_hub(
    loads: DataFrame, routes: DataFrame, id_columns: Sequence[str]
) -> DataFrame:
    """Add ``hub`` and ``hub_distance_km`` for the nearest alternative destination with a route from the load's origin.

    Both are null unless the hub is closer than the load's own destination. Ties are broken by name.
    A load excludes only its own destination, so the two shortest routes per origin are sufficient.
    """
    outbound_routes = routes.filter(
        (col("distance_km") > 0) & (col("destination") != col("origin"))
    )
    shortest_routes = top_n_per_key(
        outbound_routes, ["origin"], ["distance_km", "destination"], 2
    ).groupBy("origin")
    hubs = shortest_routes.agg(
        sort_array(collect_list(struct("distance_km", "destination"))).alias("hubs")
    )
    closer_hubs = F.filter(
        "hubs",
        lambda hub: ~hub.destination.eqNullSafe(col("destination"))
        & (hub.distance_km < col("distance_km")),
    )
    nearest_hub = get(closer_hubs, 0)
    joined = lookup_salted(loads, materialize(hubs), ["origin"], id_columns)
    return joined.withColumns(
        {"hub": nearest_hub.destination, "hub_distance_km": nearest_hub.distance_km}
    ).drop("hubs")


def reroute_to_hub(loads: DataFrame) -> DataFrame:
    """Recompute each load's distance, transit time and excursion hours for the trip to its hub; null if it has no hub."""
    transit_hours = col("transit_duration_hr")
    excursion_hours = col("temp_excursion_hours")
    stop_hours = least(lit(STOP_HOURS), transit_hours)
    rerouted_hours = (
        try_divide(
            (transit_hours - stop_hours) * col("hub_distance_km"), col("distance_km")
        )
        + stop_hours
    )
    return loads.withColumns(
        {
            "destination": col("hub"),
            "distance_km": col("hub_distance_km"),
            "transit_duration_hr": rerouted_hours,
            "temp_excursion_hours": when(transit_hours == 0, excursion_hours).otherwise(
                excursion_hours * rerouted_hours / transit_hours
            ),
        }
    )
