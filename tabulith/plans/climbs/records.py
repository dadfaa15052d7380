"""Column names and training data selection for the climbs table."""

from pyspark.sql import DataFrame

from tabulith.operators.cleaning import distinct_complete_rows

KEY = "climb_id"
LABEL = "succeeded"
WEATHER = ("temperature", "humidity", "wind_speed", "wind_direction", "solar_radiation")
MEASURES = ("battery_voltage", *WEATHER)


def labelled(climbs: DataFrame) -> DataFrame:
    """Return deduplicated climbs with no missing values and a label of 0 or 1."""
    return distinct_complete_rows(climbs.filter(f"{LABEL} IN (0, 1)"))
