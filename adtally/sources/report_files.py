"""Read and write CSV reports: one directory per report, with file names sorted in row order."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, regexp_replace, when
from pyspark.sql.types import DoubleType, StructType

# Escape quotes by doubling and keep whitespace. Null is an empty cell; an empty string is "".
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def _format_plain_decimal(column: str) -> Column:
    """Format a double as a string, avoiding Spark's scientific notation (1.0E7) for large values."""
    amount = col(column)
    decimal_str = amount.try_cast("decimal(38, 10)").cast("string")
    large_str = when(
        F.abs(amount) >= 1e7, regexp_replace(decimal_str, r"(\.\d+?)0*$", "$1")
    )
    return coalesce(large_str, amount.cast("string"))


def write_report(df: DataFrame, reports_dir: str, name: str) -> None:
    """Overwrite ``<reports_dir>/<name>`` with pre-sorted rows. Every file has a header."""
    double_cols = [
        column.name for column in df.schema if isinstance(column.dataType, DoubleType)
    ]
    formatted_df = df.withColumns(
        {column: _format_plain_decimal(column) for column in double_cols}
    )
    formatted_df.write.mode("overwrite").options(**_CSV_OPTIONS).csv(
        f"{reports_dir}/{name}"
    )


def read_report(
    spark: SparkSession, reports_dir: str, name: str, schema: StructType
) -> DataFrame:
    """Read a report with the given schema."""
    # Empty cells are always null. Overriding nullValue preserves "" as an empty string.
    reader = spark.read.schema(schema).options(
        **_CSV_OPTIONS, nullValue="\0", mode="FAILFAST"
    )
    return reader.csv(f"{reports_dir}/{name}", multiLine=True, lineSep="\n")
