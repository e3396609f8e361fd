"""ID lists supplied as input to a run. They can be arbitrarily large, so they are joined and never collected."""

from pyspark.sql import DataFrame, SparkSession

from pestle.sources.csv_files import read_csv
from pestle.sources.schemas import BIGINT, build_struct
from pestle.storage import Folder


def read_id_list(
    spark: SparkSession, source: str | DataFrame, id_column: str
) -> DataFrame:
    """Read the ID column from a DataFrame, CSV files with a header, or Parquet, keeping duplicates and nulls."""
    if isinstance(source, DataFrame):
        return source.select(id_column)
    if any(name.endswith(".csv") for name in Folder(spark, source).names()):
        return read_csv(spark, source, build_struct(**{id_column: BIGINT}))
    return spark.read.parquet(source).select(id_column)
