"""Session settings the library relies on, and the shared working folder."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

# Wall-clock conversions are written against UTC instants; a session in
# another zone would shift every parsed timestamp without an offset.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    # Facts have a folder per sale date; a Spark job to list a few years of them costs more than it saves.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the operators assume (UTC session zone, AQE)."""
    for key, value in SESSION_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def _checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; a local session without one gets a private folder."""
    context = spark.sparkContext
    if not context.getCheckpointDir():
        if not context.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="possum-"))
    return context.getCheckpointDir()


def workspace(spark: SparkSession, *parts: str) -> str:
    """Folder for tables, stream checkpoints and models that outlive a session.

    It lies under the setting ``spark.possum.dir``, else under the folder that
    ``spark.checkpoint.dir`` names. Both stay the same from session to session,
    so a later one finds what an earlier one loaded. On a cluster the folder
    must be shared. Without either setting, the session's own checkpoint folder
    is used and nothing is found again.
    """
    own = _checkpoint_dir(spark)
    root = spark.conf.get("spark.possum.dir", None) or spark.conf.get("spark.checkpoint.dir", None) or own
    return os.path.join(root, *parts)
