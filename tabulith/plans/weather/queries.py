"""Entry points that run the weather report jobs on a dataset folder."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulith.functions.numbers import is_greater_than, inside
from tabulith.operators.documents import (
    Search,
    apply_changes,
    at,
    run_searches,
    in_bounding_box,
    select_paths,
)
from tabulith.runtime import new_scratch_path
from tabulith.sources.series import SeriesStore
from tabulith.sources.tables import read_table
from tabulith.sources.warehouse import Warehouse

# Bounding box for Canada.
REGION_LONGITUDES = (-141.0, -52.6)
REGION_LATITUDES = (41.6, 83.2)
REGION_PATHS = (
    "doc_id",
    "ts",
    "geo.coordinates",
    "elevation",
    "air_temperature",
    "dew_point",
    "pressure",
    "wind",
    "visibility",
    "sky_condition",
    "sections",
    "precipitation",
)
