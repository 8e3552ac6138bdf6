"""Asset register views shared by jobs across domains."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, col

from fleetwatt.functions.text import digits
from fleetwatt.operators.reshape import entries

# Maintenance system codes for the asset types and the odometer's meter name and unit.
BUS = "FLOTA"
CHARGER = "CARGADOR"
ODOMETER = "ODOMKMS"
KILOMETRES = "KMS"


def get_attribute_specs(attribute: str) -> Column:
    """Filter an asset's ``specs`` array to one attribute. Normally exactly one entry matches."""
    return F.filter("specs", lambda spec: spec["assetattrid"] == attribute)


def get_buses(assets: DataFrame) -> DataFrame:
    """Return bus assets with their ``bus_class`` and ``vehicle`` number (the digits in the description)."""
    return assets.filter(col("assettype") == BUS).withColumns(
        {
            "vehicle": digits("description"),
            "bus_class": array_max(get_attribute_specs("TIPO")["alnvalue"]),
        }
    )


def get_chargers(assets: DataFrame) -> DataFrame:
    """Return each ``charger`` with its ``company`` and ``canopy``."""
    return assets.filter(col("assettype") == CHARGER).select(
        col("assetnum").alias("charger"),
        col("siteid").alias("company"),
        array_max(get_attribute_specs("CANOPI")["numvalue"]).alias("canopy"),
    )


def get_bus_readings(assets: DataFrame) -> DataFrame:
    """Return all bus meter readings with a non-null reading date."""
    return entries(get_buses(assets), "readings", "assetnum").filter(
        "readingdate IS NOT NULL"
    )


def get_odometer_readings(assets: DataFrame) -> DataFrame:
    """Return dated odometer readings. ``reading`` is cumulative and ``delta`` is the distance as entered."""
    return get_bus_readings(assets).filter(col("metername") == ODOMETER)
