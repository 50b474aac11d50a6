"""JSON-lines input whose column types come from the values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_inferred(spark: SparkSession, path: str, sampling_ratio: float = 1.0) -> DataFrame:
    """Read JSON lines, inferring every column's type, timestamps included.

    ISO 8601 text with or without offsets and fractions is inferred as a
    timestamp when every sampled value of the column parses as one; otherwise
    the column stays text.  Integers become ``bigint`` and lists arrays.
    Inference costs one extra pass over the sampled input; lower
    ``sampling_ratio`` on very large inputs whose types are uniform.
    """
    return (
        spark.read.option("inferTimestamp", "true")
        .option("samplingRatio", str(sampling_ratio))
        .option("mode", "FAILFAST")
        .json(path)
    )
