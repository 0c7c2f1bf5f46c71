"""Trip distances from sites to delivery addresses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.functions.geo import distance_m, has_valid_coordinates, parse_wkt_point
from platewise.sources.chain import Chain, order_headers


def trips_with_distance(chain: Chain, deliveries: DataFrame) -> DataFrame:
    """Add the order's ``restaurant_id`` and the great-circle distance to the address (``km``), each null if unknown."""
    distance_km = F.when(
        has_valid_coordinates("location") & has_valid_coordinates("destination"),
        distance_m("location", "destination") / 1000,
    )
    return (
        deliveries.withColumn(
            "destination",
            parse_wkt_point(F.get_json_object("delivery_address", "$.location")),
        )
        .join(order_headers(chain.orders), "order_id", "left")
        .join(chain.sites.select("restaurant_id", "location"), "restaurant_id", "left")
        .select(*deliveries.columns, "restaurant_id", distance_km.alias("km"))
    )
