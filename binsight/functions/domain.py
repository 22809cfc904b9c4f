"""Fleet domain rules as Column expressions.

Thresholds are the operational ones: a container above 60 % needs
collection, above 90 % it is urgent.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NEEDS_COLLECTION_ABOVE = 60.0
URGENT_ABOVE = 90.0
DEFAULT_CAPACITY_LITERS = 2400
DEFAULT_TRUCK_CAPACITY_KG = 25000.0
KG_PER_LITER = 0.30

# Circuit-id tokens that name the city side: DU/DI east, RU/RI west.
EAST_TOKENS = ("_DU_", "_DI_")
WEST_TOKENS = ("_RU_", "_RI_")
# Longitude that splits east from west when a position is known.
ZONE_SPLIT_LONGITUDE = -56.17
# City bounding box (latitude, longitude ranges) used for validity flags.
CITY_LAT = (-34.95, -34.70)
CITY_LON = (-56.40, -55.95)


def priority(fill: Column) -> Column:
    """> 90 HIGH, > 60 NORMAL, > 30 NORMAL, else LOW (null fill gives null)."""
    return (F.when(fill.isNull(), F.lit(None).cast("string"))
            .when(fill > URGENT_ABOVE, "HIGH")
            .when(fill > NEEDS_COLLECTION_ABOVE, "NORMAL")
            .when(fill > 30, "NORMAL")
            .otherwise("LOW"))


def needs_collection(fill: Column) -> Column:
    return F.when(fill.isNull(), F.lit(None).cast("boolean")).otherwise(fill > NEEDS_COLLECTION_ABOVE)


def zone_from_circuit(circuit_id: Column) -> Column:
    """Zone from the id token, case-insensitive; 'unknown' otherwise."""
    up = F.upper(circuit_id)
    east = up.contains(EAST_TOKENS[0]) | up.contains(EAST_TOKENS[1])
    west = up.contains(WEST_TOKENS[0]) | up.contains(WEST_TOKENS[1])
    return F.when(east, "east").when(west, "west").otherwise("unknown")


def zone_from_longitude(lon: Column) -> Column:
    return F.when(lon >= ZONE_SPLIT_LONGITUDE, "east").otherwise("west")


def in_city(lat: Column, lon: Column) -> Column:
    return lat.between(*CITY_LAT) & lon.between(*CITY_LON)


def demand_kg(fill: Column, capacity_liters: Column) -> Column:
    """Estimated load: fill/100 x litres (default 2400) x 0.30 kg per litre."""
    litres = F.coalesce(capacity_liters.cast("double"), F.lit(float(DEFAULT_CAPACITY_LITERS)))
    return fill / 100.0 * litres * KG_PER_LITER


def visit_prize(fill: Column) -> Column:
    """Prize of visiting a container: 10000 above 90 %, 3000 above 60 %,
    200 + (fill - 20) x 32.5 above 40 %, else 0."""
    return (F.when(fill > 90, F.lit(10000.0))
            .when(fill > 60, F.lit(3000.0))
            .when(fill > 40, F.lit(200.0) + (fill - 20.0) * 32.5)
            .otherwise(F.lit(0.0)))


def fill_class(fill: Column) -> Column:
    """Dashboard class: >= 80 full, >= 60 high, >= 30 medium, else low."""
    return F.when(fill >= 80, "full").when(fill >= 60, "high").when(fill >= 30, "medium").otherwise("low")


def driver_badge(fill: Column) -> Column:
    """Driver app badge: > 70 high, > 40 medium, else low."""
    return F.when(fill > 70, "high").when(fill > 40, "medium").otherwise("low")


def bar_band(fill: Column) -> Column:
    """Bar colour band: >= 80 red, >= 60 orange, >= 40 yellow, else green."""
    return F.when(fill >= 80, "red").when(fill >= 60, "orange").when(fill >= 40, "yellow").otherwise("green")


def improvement_band(pct: Column) -> Column:
    """Improvement colour: >= 25 green, >= 10 blue, >= 0 yellow, < 0 red."""
    return (F.when(pct.isNull(), F.lit(None).cast("string"))
            .when(pct >= 25, "green").when(pct >= 10, "blue").when(pct >= 0, "yellow").otherwise("red"))


def shift_from_local_hour(hour: Column) -> Column:
    """Collection shift of a local (UTC-3) hour: 06-14 morning, 14-22 afternoon, else night."""
    return F.when((hour >= 6) & (hour < 14), "morning").when((hour >= 14) & (hour < 22), "afternoon").otherwise("night")


def local_hour(ts: Column, offset: str = "-03:00") -> Column:
    return F.hour(F.from_utc_timestamp(ts, offset))


def short_label(circuit_id: Column) -> Column:
    """Chart label: the id itself up to 16 characters, else its last 14."""
    return F.when(F.length(circuit_id) <= 16, circuit_id).otherwise(F.substring(circuit_id, -14, 14))
