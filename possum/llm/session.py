"""Session settings for operators that hand whole texts to Python."""

from __future__ import annotations

from pyspark.sql import SparkSession

from possum.session import prepare

# Spark sends this many rows to Python at a time. A row is a whole document, so
# the usual 10,000 would keep tens of megabytes in every buffer on the way.
ROWS_PER_BATCH = "1000"


def prepare_for_texts(spark: SparkSession) -> SparkSession:
    """Apply the library's session settings, with small batches between Spark and Python."""
    prepare(spark).conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", ROWS_PER_BATCH)
    return spark
