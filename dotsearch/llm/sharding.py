"""A uniform shuffle of a whole table into shards of equal row counts.

Two passes, as in an external shuffle.  The first scatters the records by a
seeded hash into buckets small enough for a task's memory.  The second puts each
bucket into random order (Spark's ``shuffle`` is a Fisher-Yates shuffle).  The buckets
one after another are the new order, which is cut into shards, so a bucket is written
to one or two of them.  Buckets follow the input's size, so a task holds one bucket
whatever the table or shard holds.

The seed fixes the order, however Spark deals out the rows: a bucket is sorted before
it is shuffled, so one that is built again after a loss comes out the same.

Every record lands in exactly one place and shard sizes differ by one row at
most.  The hash covers all columns, so rows that share a key spread out; only
rows equal in every column share a bucket.  Nulls, empty texts and extra columns
pass through unchanged, and an empty table gives an empty result.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET_BYTES = 16 << 20
#: With more buckets, several are shuffled by one task, one after another.
MOST_PARTITIONS = 20_000


def record_bytes(text: Column) -> Column:
    """UTF-8 bytes of a text, none for null, plus 16 for the rest of the record."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 16).cast("long")


def shuffle_into_shards(records: DataFrame, size: Column, shards: int, seed: int = 0,
                        bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """``records`` with ``shard`` (0 to ``shards`` - 1) and ``slot`` (place in the shard, from 0).

    ``size`` is a record's size in bytes and sets the number of buckets.  Columns
    of ``records`` named ``shard`` or ``slot`` are replaced.
    """
    payload = records.drop("shard", "slot")
    rows, total = records.agg(F.count("*"), F.coalesce(F.sum(size), F.lit(0))).first()
    buckets = max(1, math.ceil(total / bucket_bytes))
    bucket = F.pmod(F.xxhash64(F.lit(seed), *[F.col(f"`{c}`") for c in payload.columns]), F.lit(buckets))
    scattered = payload.select(bucket.alias("bucket"), F.struct("*").alias("record"))

    # one row per bucket: where its rows begin in the whole order
    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = scattered.groupBy("bucket").count().select(
        "bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))

    # Spark's shuffle draws per partition, so a bucket always has the same place in the same partition
    parts = min(buckets, MOST_PARTITIONS)
    gathered = scattered.withColumn("part", (F.col("bucket") % parts).cast("int")).repartitionById(parts, "part").groupBy(
        "part", "bucket").agg(F.sort_array(F.collect_list("record")).alias("records")).sortWithinPartitions("bucket")
    mixed = gathered.select("bucket", F.shuffle("records", F.lit(seed)).alias("records"))
    # the starts take a millionth of the table's size; a shuffle join would move the buckets once more
    placed = mixed.join(F.broadcast(starts), "bucket").select("start", F.posexplode("records").alias("pos", "record"))
    # shard i begins at place floor(i * rows / shards)
    place = F.col("start") + F.col("pos")
    in_shard = placed.select("record", place.alias("place"), F.expr(f"((start + pos + 1) * {shards} - 1) div {max(rows, 1)}").alias("shard"))
    return in_shard.select("record.*", F.col("shard").cast("int").alias("shard"),
                           (F.col("place") - F.expr(f"shard * {rows} div {shards}")).alias("slot"))


def write_shards(sharded: DataFrame, path: str) -> DataFrame:
    """Write each shard to its own folder ``shard=N`` below ``path``, which must not exist; returns what was written.

    Rows carry ``slot``; a reader that wants the exact order sorts a shard by it.
    """
    sharded.write.partitionBy("shard").parquet(path)
    return sharded.sparkSession.read.schema(sharded.schema).parquet(path).select(*[F.col(f"`{c}`") for c in sharded.columns])
