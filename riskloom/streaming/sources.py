"""Streaming file sources over Parquet landing directories."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from riskloom.operators.missing import nan_to_null


def read_stream(
    spark: SparkSession, input_dir: str, schema: StructType, files_per_batch: int = 1000
) -> DataFrame:
    """Stream the files that arrive in `input_dir` or its subdirectories, converting NaN to null."""
    reader = spark.readStream.schema(schema).options(
        maxFilesPerTrigger=files_per_batch, recursiveFileLookup=True
    )
    return nan_to_null(reader.parquet(input_dir))
