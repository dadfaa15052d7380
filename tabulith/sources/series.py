"""Time series storage partitioned for efficient time-range scans of a single series."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, year
from pyspark.sql.types import IntegerType, StructField, StructType


@dataclass(frozen=True)
class SeriesStore:
    """A Parquet dataset partitioned by series hash bucket and year, sorted within partitions by series and time.

    Each file in a load covers a contiguous range of series and time. Reads use partition pruning on bucket and year,
    and Parquet statistics skip all but the few files containing the series. The partition count does not grow with
    the number of series. Size `buckets` for the data volume and do not change it after the first write.
    """

    path: str
    schema: StructType
    series: str
    time: str
    buckets: int = 4

    def _bucket(self, series_col: Column) -> Column:
        return pmod(
            F.hash(series_col.cast(self.schema[self.series].dataType)),
            lit(self.buckets),
        )

    def append(self, df: DataFrame) -> None:
        partition_cols = {
            "series_bucket": self._bucket(col(self.series)),
            "series_year": year(self.time),
        }
        # The sort produces evenly sized range partitions, so a skewed series is split across several by time.
        sorted_df = df.withColumns(partition_cols).orderBy(
            *partition_cols, self.series, self.time
        )
        sorted_df.write.partitionBy(*partition_cols).parquet(self.path, mode="append")

    def scan(
        self, spark: SparkSession, series_id: str | int, start: datetime, end: datetime
    ) -> DataFrame:
        """Return the rows of one series from `start` (inclusive) to `end` (exclusive)."""
        partition_fields = [
            StructField(name, IntegerType())
            for name in ("series_bucket", "series_year")
        ]
        df = spark.read.schema(
            StructType(self.schema.fields + partition_fields)
        ).parquet(self.path)
        lower, upper = (
            lit(bound.isoformat()).cast(self.schema[self.time].dataType)
            for bound in (start, end)
        )
        return (
            df.filter(col("series_bucket") == self._bucket(lit(series_id)))
            .filter(col("series_year").between(year(lower), year(upper)))
            .filter(
                (col(self.series) == series_id)
                & (col(self.time) >= lower)
                & (col(self.time) < upper)
            )
            .select(*self.schema.names)
        )
