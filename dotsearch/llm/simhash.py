"""Near-duplicate groups by SimHash fingerprints and deletion variants.

A document's fingerprint has 64 bits; bit i is 1 when more than half of the document's
shingle hashes have it set.  Documents are linked when their fingerprints differ in at
most ``MOST_BITS`` (3) bits; groups are the connected components.

1. Equal fingerprints are one class, so copies cost one row from here on.
2. A fingerprint is cut into two segments.  Of three differing bits one segment holds at
   most one, so that the two fingerprints agree on the segment once the right bit is
   left out.  Every fingerprint is indexed under its 64 variants (a segment less one of
   its 32 bits), and fingerprints meet in buckets of equal variants.
3. Inside a bucket the differing bits are counted.  Only a spanning star per linked set
   leaves the task, so a bucket never turns into pairs.
4. A bucket with more than ``BUCKET`` fingerprints is spread again in the same way: the
   other segment is cut in two and once more loses one bit.  After the third cut only 11
   bits are open, so a bucket then holds at most 2,048 fingerprints however many
   documents there are.  Nothing is capped and no link is lost.

Defined results for odd rows: a null, empty or blank text has the fingerprint zero and is
linked like any other; a text with fewer words than a shingle is one shingle; rows that
repeat a doc_id are judged by their own texts; a row without doc_id joins a group but never
names it; texts of any length are read whole; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dotsearch.operators.similarity import connected_components
from dotsearch.session import ship_package
from dotsearch.sources.fs import checkpointed

MOST_BITS = 3
#: Fingerprints that a task compares at once.
BUCKET = 4096

_SEED = 42


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The SimHash of a text's word shingles, repeats included; zero for a text without words.

    Words are runs of anything but ASCII white space; only A-Z are lower-cased.
    """
    from xxhash import xxh64_intdigest

    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    n = len(words) - size + 1
    shingles = map(b" ".join, zip(*(islice(words, k, None) for k in range(size))))
    hashes = np.fromiter((xxh64_intdigest(s, _SEED) for s in shingles), "<u8", n)
    ones = np.zeros(64, np.int64)
    for at in range(0, n, 1 << 14):
        octets = hashes[at:at + (1 << 14)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """(doc_id, print) for every row of ``docs``; ``print`` holds the 64 bits as a signed long."""
    ship_package(docs.sparkSession)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], names=["doc_id", "print"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(sign, "doc_id long, print long")


def _spread(prints: DataFrame, width: int) -> DataFrame:
    """Every fingerprint under its variants of the open segment, ``width`` bits from ``open`` on.

    ``fixed`` marks the bits in which all fingerprints of a bucket agree, ``value`` holds them.
    """
    half = width // 2
    one = F.lit(1).cast("long")
    upper = F.col("skip") >= half  # the bit left out lies in the upper half, which the variant fixes
    fixed_start = F.col("open") + F.when(upper, half).otherwise(0)
    segment = F.call_function("shiftleft", F.lit((1 << half) - 1).cast("long"), fixed_start)
    left_out = F.bitwise_not(F.call_function("shiftleft", one, F.col("open") + F.col("skip")))
    return (prints.withColumn("skip", F.explode(F.sequence(F.lit(0), F.lit(width - 1))))
            .select("print", F.col("fixed").bitwiseOR(segment.bitwiseAND(left_out)).alias("fixed"),
                    (F.col("open") + F.when(upper, 0).otherwise(half)).alias("open"))
            .withColumn("value", F.col("print").bitwiseAND(F.col("fixed"))))


def stars(prints: np.ndarray, most_bits: int = MOST_BITS) -> list[tuple[int, int]]:
    """(first, member) for every linked set of distinct fingerprints, each member once."""
    left = np.sort(prints)
    found = []
    while len(left) > 1:
        first, left = left[0], left[1:]
        reached = [first]
        while reached and len(left):
            near = np.bitwise_count((left ^ reached.pop()).view(np.uint64)) <= most_bits
            if near.any():
                members = left[near]
                left = left[~near]
                reached.extend(members)
                found.extend((int(first), int(m)) for m in members)
    return found


def _bucket_links(buckets: DataFrame) -> DataFrame:
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(0)
            values, ends = lists.flatten().to_numpy(), np.cumsum(lists.value_lengths().to_numpy())
            found = [pair for a, b in zip([0, *ends[:-1].tolist()], ends.tolist()) for pair in stars(values[a:b])]
            src, dst = zip(*found) if found else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(src, pa.int64()), pa.array(dst, pa.int64())], names=["src", "dst"])

    return buckets.groupBy("fixed", "value").agg(F.collect_list("print").alias("prints")).select("prints").mapInArrow(
        link, "src long, dst long")


def fingerprint_links(prints: DataFrame, bucket: int = BUCKET) -> DataFrame:
    """Links (src, dst) that connect the same distinct fingerprints as all pairs within the limit do."""
    rows = prints.select("print", F.lit(0).cast("long").alias("fixed"), F.lit(0).alias("open"))
    links = None
    for width in (64, 32, 16):
        spread = _spread(rows, width)
        shared = spread.groupBy("fixed", "value").count().filter("count > 1")
        met = checkpointed(spread.join(shared, ["fixed", "value"]))
        large = met.filter(F.col("count") > bucket) if width > 16 else met.limit(0)
        small = met.filter(F.col("count") <= bucket) if width > 16 else met
        found = _bucket_links(small)
        links = found if links is None else links.unionByName(found)
        if large.isEmpty():
            break
        rows = large.select("print", "fixed", "open")
    return links.distinct()


def fingerprint_groups(docs: DataFrame, shingle_words: int = 3, bucket: int = BUCKET) -> DataFrame:
    """One row per row of ``docs``: (doc_id, print, component_id).

    ``component_id`` is the smallest doc_id that links reach from the document, itself included.
    """
    signed = checkpointed(fingerprints(docs, shingle_words))
    classes = checkpointed(signed.groupBy("print").agg(F.min("doc_id").alias("smallest")))
    groups = connected_components(fingerprint_links(classes, bucket)).withColumnRenamed("node", "print")
    linked = classes.join(groups, "print")
    names = linked.groupBy("component").agg(F.min("smallest").alias("named"))
    named = classes.join(linked.join(names, "component").select("print", "named"), "print", "left").select(
        "print", F.coalesce("named", "smallest").alias("component_id"))
    # a fingerprint that a large share of the documents have makes a skewed join, which Spark splits at run time
    return signed.join(named, "print").select("doc_id", "print", "component_id")
