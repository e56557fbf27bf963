"""The result sink: a folder of headerless comma-separated parts that replaces any earlier folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: How ``from_csv`` reads the fields of a written line.
RESULT_READ_OPTIONS = {"sep": ",", "quote": '"', "escape": '"', "nullValue": ""}


def _field(name: str) -> Column:
    """A value as written: NULL as nothing, an empty string as two quotes, quoted where needed."""
    text = F.col(name).cast("string")
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(text.isNull(), "").when((text == "") | text.rlike('[,"\\r\\n]'), quoted).otherwise(text)


def write_result(df: DataFrame, path: str) -> None:
    """Write ``df`` to the folder ``path``, one line per row, replacing that folder if it exists.

    Lines are written as text, since a CSV writer leaves out the line of a single NULL value.
    Spark's overwrite removes the old folder before the job commits, so no part file of an
    earlier or interrupted run survives in it.
    """
    df.select(F.concat_ws(",", *map(_field, df.columns)).alias("line")).write.mode("overwrite").text(path)


def read_result_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of all part files of a result folder, one row per line (column ``line``)."""
    return spark.read.text(path).withColumnRenamed("value", "line")
