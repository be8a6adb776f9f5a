"""Exact copies of texts, found by splitting documents on successive bytes.

The first split deals all documents by their length and first bytes; each
later one deals what is left by the next stretch of bytes, eight times as long
as the one before. A document that is alone in its group has no copy and
leaves; a group whose text has ended holds copies. Texts are compared byte by
byte, never by a digest, and only documents that still share their beginning
with another one are read further.

Every split counts its groups before they are joined with the documents, so a
group of very many copies costs one row per task there, and the join may
deal its documents over many tasks. Documents move to their group by a shuffle
at every size, so the work grows in step with the input.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from possum.session import workspace

FIRST_BYTES = 32
GROWTH = 8
_TO_THE_END = (1 << 31) - 1


def exact_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Which documents are copies of each other, and which one of each group stays.

    Returns one row per row of ``docs``: its id, ``keep_id`` (the largest id
    among equal texts), ``group_size``, ``kept`` and ``text_sha256``. A NULL text
    counts as empty, and empty texts equal each other. Rows that repeat an id
    are rows of their own, of which at most one is kept; a NULL id is kept only
    if no equal text has an id. An empty table gives an empty result.
    """
    made = workspace(docs.sparkSession, f"exact-copies-{uuid.uuid4().hex}")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{made}/{name}")
        return docs.sparkSession.read.parquet(f"{made}/{name}")

    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    rows = docs.select(F.col(id_column).alias("id"), text.cast("binary").alias("bytes"), F.sha2(text, 256).alias("text_sha256"))
    start = [F.octet_length("bytes").cast("long").alias("part"), F.substring("bytes", 1, FIRST_BYTES).alias("stretch")]
    shared = stored(rows.select(*start).groupBy("part", "stretch").count().where("count > 1").drop("count"), "beginnings")
    rows = stored(
        rows.select("*", *start).join(shared.withColumn("shared", F.lit(True)).hint("merge"), ["part", "stretch"], "left").select(
            F.monotonically_increasing_id().alias("row"), "id", "text_sha256", F.when(F.col("shared"), F.col("part")).alias("part"),
            F.octet_length("bytes").alias("size"), F.when(F.col("shared"), F.col("bytes")).alias("bytes"),
        ),
        "0",
    )
    results = [_alone(rows.where("part is null"))]
    left, read, step = rows.where("part is not null"), 0, FIRST_BYTES * GROWTH
    while not left.isEmpty():
        named = left.withColumn("stretch", F.substring("bytes", 1, step))
        # The row that would stay names the group from here on.
        groups = named.groupBy("part", "stretch").agg(
            F.count("*").alias("group_size"), F.max("id").alias("keep_id"), F.coalesce(F.max_by("row", "id"), F.max("row")).alias("keeper")
        )
        read += step
        going_on = (F.col("size") > read) & F.col("keeper").isNotNull()
        rows = stored(
            named.join(groups.where("group_size > 1").hint("merge"), ["part", "stretch"], "left").select(
                "row", "id", "text_sha256", F.col("keeper").alias("part"), "size", "keep_id", "group_size",
                F.when(going_on, F.substring("bytes", step + 1, _TO_THE_END)).alias("bytes"),
            ),
            str(read),
        )
        ended = rows.where(F.col("part").isNotNull() & F.col("bytes").isNull())
        results += [_alone(rows.where("part is null")), _named(ended, "keep_id", "group_size", F.col("row") == F.col("part"))]
        left, step = rows.where(F.col("bytes").isNotNull()).drop("keep_id", "group_size"), min(step * GROWTH, 1 << 30)
    found = results[0]
    for more in results[1:]:
        found = found.unionByName(more)
    return found.withColumnRenamed("id", id_column)


def _named(rows: DataFrame, keep_id, group_size, kept) -> DataFrame:
    column = lambda c: F.col(c) if isinstance(c, str) else c
    return rows.select(
        "id", column(keep_id).alias("keep_id"), column(group_size).cast("long").alias("group_size"), kept.alias("kept"), "text_sha256"
    )


def _alone(rows: DataFrame) -> DataFrame:
    return _named(rows, "id", F.lit(1), F.lit(True))
