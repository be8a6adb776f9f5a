"""Versioned table folders published atomically.

Each table is a folder of versions ``v00000001``, ``v00000002``, ... A version
counts only once Spark's job commit has written its ``_SUCCESS`` marker, so
readers never see a half-written table and a failed write leaves the
previous version current. Paths go through the Hadoop file system API and
work the same on a local disk, HDFS or an object store.
"""

from __future__ import annotations

import json
import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_VERSION = re.compile(r"^v(\d{8})$")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath, jvm


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = _fs(spark, path)
    return bool(fs.exists(hpath))


def versions(spark: SparkSession, table_dir: str) -> list[int]:
    """Committed versions of a table, oldest first."""
    fs, hpath, jvm = _fs(spark, table_dir)
    if not fs.exists(hpath):
        return []
    found = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        match = _VERSION.match(name)
        if match and status.isDirectory():
            marker = jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if fs.exists(marker):
                found.append(int(match.group(1)))
    return sorted(found)


def version_path(table_dir: str, version: int) -> str:
    return f"{table_dir.rstrip('/')}/v{version:08d}"


def current_path(spark: SparkSession, table_dir: str) -> str | None:
    found = versions(spark, table_dir)
    return version_path(table_dir, found[-1]) if found else None


def publish(df: DataFrame, table_dir: str) -> str:
    """Write ``df`` as a new version and return its path."""
    spark = df.sparkSession
    found = versions(spark, table_dir)
    path = version_path(table_dir, (found[-1] + 1) if found else 1)
    df.write.mode("overwrite").parquet(path)
    # The schema travels with the version: an empty version has no data file
    # to infer it from.
    write_text(spark, f"{path}/_schema.json", df.schema.json())
    return path


def read_version(spark: SparkSession, path: str) -> DataFrame:
    """Read one table version with the schema it was written with."""
    text = read_text(spark, f"{path}/_schema.json")
    reader = spark.read
    if text:
        reader = reader.schema(StructType.fromJson(json.loads(text)))
    return reader.parquet(path)


def read_current(spark: SparkSession, table_dir: str) -> DataFrame | None:
    path = current_path(spark, table_dir)
    return read_version(spark, path) if path else None


def publish_dates(df: DataFrame, table_dir: str, by: str) -> dict[str, str]:
    """Write ``df`` with one new folder per date of column ``by``; returns date text -> folder.

    Each call has folders of its own beside those of earlier ones, so readers
    of earlier folders are not disturbed and a retried write never mixes with
    what a failed one left. Rows without a date share a folder.
    """
    version = f"v{uuid.uuid4().hex}"
    # Adaptive rebalance: one date's rows go to few files, and a hot date is split across tasks.
    df.withColumn("version", F.lit(version)).hint("rebalance", by).write.mode("append").partitionBy(by, "version").parquet(table_dir)
    fs, _, jvm = _fs(df.sparkSession, table_dir)
    found = fs.globStatus(jvm.org.apache.hadoop.fs.Path(f"{table_dir}/{by}=*/version={version}"))
    folders = [status.getPath() for status in found]
    return {path.getParent().getName().split("=", 1)[1]: path.toString() for path in folders}


def read_dates(spark: SparkSession, folders: list[str], schema: StructType) -> DataFrame:
    """Rows of the given date folders; filters on the date skip whole folders."""
    tables: dict[str, list[str]] = {}
    for folder in folders:
        tables.setdefault(folder.rsplit("/", 2)[0], []).append(folder)
    parts = [spark.read.schema(schema).option("basePath", root).parquet(*own).select(*schema.names) for root, own in tables.items()]
    if not parts:
        return spark.createDataFrame([], schema)
    for more in parts[1:]:
        parts[0] = parts[0].unionByName(more)
    return parts[0]


def remove(spark: SparkSession, path: str) -> None:
    """Delete a folder or file that the caller made."""
    fs, hpath, _ = _fs(spark, path)
    fs.delete(hpath, True)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file (a marker or a model note) through Hadoop."""
    fs, hpath, _ = _fs(spark, path)
    out = fs.create(hpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, hpath, jvm = _fs(spark, path)
    if not fs.exists(hpath):
        return None
    stream = fs.open(hpath)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def read_texts(spark: SparkSession, folder: str) -> list[str]:
    """Contents of the small text files in a folder; none if it does not exist."""
    fs, hpath, _ = _fs(spark, folder)
    if not fs.exists(hpath):
        return []
    return [read_text(spark, status.getPath().toString()) or "" for status in fs.listStatus(hpath)]


def file_signature(spark: SparkSession, paths: list[str]) -> str:
    """Sizes and modification times of input files, to tell inputs apart."""
    parts = []
    for path in paths:
        fs, hpath, _ = _fs(spark, path)
        if not fs.exists(hpath):
            parts.append(f"{path}:missing")
            continue
        summary = fs.getContentSummary(hpath)
        status = fs.getFileStatus(hpath)
        parts.append(f"{path}:{summary.getLength()}:{summary.getFileCount()}:{status.getModificationTime()}")
    return "|".join(parts)
