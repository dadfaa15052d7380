"""Column expressions that use only built-in Spark functions, so they run entirely in the JVM."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(col: ColumnOrName) -> Column:
    return F.col(col) if isinstance(col, str) else col


def quoted(name: str) -> str:
    """Quote a column or table name as a SQL identifier, allowing dots, spaces and backticks in the name."""
    return "`" + name.replace("`", "``") + "`"
