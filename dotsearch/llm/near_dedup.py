"""Groups of near-duplicate documents by b-bit MinHash.

Documents are linked when the sets of their word shingles have a Jaccard
similarity of at least the threshold; groups are the connected components.

1. Every document gets the minima of ``HASHES`` hash functions over its set, kept
   as ``BITS`` low bits each, and a key per band of ``ROWS`` minima.
2. Documents with equal sets are one class with one representative, so a group of
   exact copies costs one document from here on.
3. Representatives that share a band key are candidates.  Bit counts of two packed
   signatures, corrected for chance collisions, estimate their similarity; clear
   misses are dropped.  A link is confirmed on the full sets.
4. A large group of near copies would have a candidate pair for every two members.
   So each document is first linked to the most similar first document of its
   bands; only members that these links leave in different groups are then compared,
   in large buckets only those that share changes against a common pivot.
   No link between groups is lost and no group is listed in pairs.

A pair of similarity 0.8 shares none of 42 bands of 6 minima once in 350,000, and its
estimate is taken for a clear miss once in 100,000.

Defined results for odd rows: a null, empty or blank text has an empty set and is
linked with nothing; a text with fewer words than a shingle is one shingle; rows
that repeat a doc_id are one document; extra columns are ignored by
``near_duplicates`` and kept by ``drop_near_duplicates``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dotsearch.llm.cache import WordCache
from dotsearch.operators.similarity import connected_components
from dotsearch.session import ship_package
from dotsearch.sources.fs import checkpointed

BANDS = 42
ROWS = 6
HASHES = BANDS * ROWS
BITS = 4
#: Estimates this far below the threshold are clear misses: four standard errors.
MARGIN = 0.12
#: In buckets of up to so many classes every two are compared.
SMALL_BUCKET = 16

_MIX = np.uint64(0x9E3779B97F4A7C15)


def _scramble(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _MIX
    return x ^ (x >> np.uint64(29))


class Shingles:
    """The set of a text's shingles of ``words`` words, as sorted 64-bit hashes.

    Words are runs of anything but ASCII white space; only A-Z are lower-cased.
    """

    def __init__(self, words: int):
        from xxhash import xxh3_64_intdigest

        self._size = words
        self._hashes = WordCache(xxh3_64_intdigest)

    def __call__(self, text: str | None) -> np.ndarray:
        words = (text or "").encode("utf-8", "replace").lower().split()
        h = np.fromiter(map(self._hashes.__getitem__, words), np.uint64, len(words))
        n = max(min(len(h), 1), len(h) - self._size + 1)
        joined = np.full(n, min(len(h), self._size), np.uint64)
        for k in range(min(len(h), self._size)):
            joined = _scramble(joined + h[k:k + n])
        return np.unique(joined)


def _signatures(docs: DataFrame, shingle_words: int, seed: int = 7) -> DataFrame:
    """Per document: set size, 128-bit hash of the set, packed signature and band keys."""
    odd = np.random.default_rng(seed).integers(0, 1 << 63, HASHES, np.uint64) * np.uint64(2) + np.uint64(1)
    weights = np.random.default_rng(seed + 1).integers(0, 1 << 63, ROWS, np.uint64) * np.uint64(2) + np.uint64(1)
    bands = np.arange(BANDS, dtype=np.uint64)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from xxhash import xxh3_128_digest

        shingles = Shingles(shingle_words)
        for batch in batches:
            sizes, keys, packed, band_keys = [], [], [], []
            for text in batch.column(1):
                s = shingles(text.as_py())
                sizes.append(len(s))
                keys.append(np.frombuffer(xxh3_128_digest(s.tobytes()), np.int64))
                if not len(s):
                    packed.append(None)
                    band_keys.append(None)
                    continue
                minima = np.full(HASHES, np.iinfo(np.uint64).max)
                for at in range(0, len(s), 2048):
                    np.minimum(minima, (odd[:, None] * s[at:at + 2048]).min(axis=1), out=minima)
                low = _scramble(minima) >> np.uint64(64 - BITS)
                planes = [np.packbits(np.resize((low >> np.uint64(b)) & np.uint64(1), 256).astype(np.uint8))
                          for b in range(BITS)]
                packed.append(np.concatenate(planes).view(np.int64))
                band_keys.append(_scramble((minima.reshape(BANDS, ROWS) * weights).sum(axis=1) + bands).view(np.int64))
            keys = np.array(keys).reshape(-1, 2)
            longs = pa.list_(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys[:, 0]), pa.array(keys[:, 1]),
                 pa.array(packed, longs), pa.array(band_keys, longs)],
                names=["doc_id", "n_shingles", "set_a", "set_b", "signature", "bands"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        sign, "doc_id long, n_shingles long, set_a long, set_b long, signature array<long>, bands array<long>")


def _estimate(x: Column, y: Column) -> Column:
    """Similarity from the equal minima, less those that are equal in ``BITS`` bits by chance."""
    words = 256 // 64
    differ = [F.bit_count(_any_bit([F.get(x, b * words + w).bitwiseXOR(F.get(y, b * words + w)) for b in range(BITS)]))
              for w in range(words)]
    # signatures are filled up from 252 to 256 minima by repeating the first ones
    equal = 1 - sum(differ[1:], differ[0]) / F.lit(256.0)
    chance = 2.0 ** -BITS
    return (equal - chance) / (1 - chance)


def _any_bit(planes: list[Column]) -> Column:
    out = planes[0]
    for p in planes[1:]:
        out = out.bitwiseOR(p)
    return out


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets reach the threshold."""
    both = pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("of_a")), "a").join(
        sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("of_b")), "b")
    common = F.size(F.array_intersect("of_a", "of_b"))
    return both.filter(100 * common >= percent * (F.size("of_a") + F.size("of_b") - common)).select("a", "b")


def _sets(docs: DataFrame, ids: DataFrame, shingle_words: int) -> DataFrame:
    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles = Shingles(shingle_words)
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                found = [shingles(t.as_py()).view(np.int64) for t in part.column(1)]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(found, pa.list_(pa.int64()))],
                                                 names=["doc_id", "shingles"])

    wanted = docs.select(F.col("doc_id").cast("long"), "text").join(ids, "doc_id", "left_semi")
    return wanted.mapInArrow(shingle, "doc_id long, shingles array<long>").dropDuplicates(["doc_id"])


def _placed_links(grouped: DataFrame, signatures: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between the groups that meet in small buckets, found by comparing every two members."""
    least = percent / 100 - MARGIN
    places = grouped.join(signatures, "rep")
    x, y = places.alias("x"), places.alias("y")
    apart = x.join(y, (F.col("x.band") == F.col("y.band")) & (F.col("x.component") < F.col("y.component"))
                   & (_estimate(F.col("x.signature"), F.col("y.signature")) >= least))
    return _confirmed(apart.select(F.col("x.rep").alias("a"), F.col("y.rep").alias("b")).distinct(), sets, percent)


def _changes(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Each member's set as its changes against the pivot's set.

    Columns: rep, component, pivot, changes, ``linked`` with the pivot, and how many changes any
    partner shares at least: ``as_far`` for a member that is not linked with the pivot, ``as_any``
    for the partner of such a member.
    """
    both = members.join(sets.select(F.col("doc_id").alias("rep"), F.col("shingles").alias("own")), "rep").join(
        sets.select(F.col("doc_id").alias("pivot"), F.col("shingles").alias("base")), "pivot")
    changes = both.withColumn("changes", F.concat(F.array_except("own", "base"), F.array_except("base", "own")))
    own, base, changed = F.size("own"), F.size("base"), F.size("changes")
    far, near = 100 - percent, 100 + percent  # linked sets differ in at most far / near of their summed sizes
    return changes.select(
        "rep", "component", "pivot", "changes", (near * changed <= far * (own + base)).alias("linked"),
        F.greatest(F.lit(1), changed - F.floor(own * far / percent)).alias("as_far"),
        (F.floor((far * (base - own) + near * changed) / (2 * near)) + 1).alias("as_any"))


def _pivot_links(grouped: DataFrame, pivots: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between the members of large buckets, without comparing every two.

    Members that are linked with the bucket's pivot are linked through it.  A member x that is not
    differs from the pivot by so much that whatever x is linked with shares some of its changes:
    |x ^ y| = |changes(x) ^ changes(y)| is small only then.  If two sets share at least n elements,
    they also share one of all but the last n - 1 of each in a common order.  With the rarest changes
    first, members meet on the few changes that they alone share.
    """
    members = grouped.join(pivots, "band").select("rep", "component", "pivot").distinct()
    changed = checkpointed(_changes(members, sets, percent))
    held = changed.select("pivot", F.explode("changes").alias("change")).groupBy("pivot", "change").count()
    ordered = changed.select("pivot", "rep", F.explode("changes").alias("change")).join(held, ["pivot", "change"]).groupBy(
        "pivot", "rep").agg(F.sort_array(F.collect_list(F.struct("count", "change"))).alias("rarest"))
    known = checkpointed(changed.drop("changes").join(ordered, ["pivot", "rep"]))

    def meeting(shared: str) -> DataFrame:
        first = F.slice("rarest", F.lit(1), F.greatest(F.lit(0), F.size("rarest") - F.col(shared) + 1).cast("int"))
        held = F.filter(first, lambda at: at["count"] > 1)["change"]
        return known.select("pivot", "rep", "component", "linked", held.alias("front")).select(
            "*", F.explode("front").alias("change"))

    def met(x: DataFrame, y: DataFrame) -> DataFrame:
        both = x.alias("x").join(y.alias("y"), (F.col("x.pivot") == F.col("y.pivot")) & (F.col("x.change") == F.col("y.change"))
                                 & (F.col("x.component") < F.col("y.component"))
                                 # members that share many changes meet once
                                 & (F.col("x.change") == F.array_min(F.array_intersect("x.front", "y.front"))))
        return both.select(F.col("x.rep").alias("a"), F.col("y.rep").alias("b"))

    # of two members that are both far from the pivot, each is the partner of such a one
    near, far = meeting("as_any"), meeting("as_far").filter("NOT linked")
    apart, close = near.filter("NOT linked"), near.filter("linked")
    pairs = met(apart, apart).unionByName(met(far, close)).unionByName(met(close, far)).distinct()
    through = changed.filter("linked AND rep <> pivot").select(F.col("pivot").alias("a"), F.col("rep").alias("b"))
    return _confirmed(pairs, sets, percent).unionByName(through)


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80, small_bucket: int = SMALL_BUCKET) -> DataFrame:
    """One row per row of ``docs``: (doc_id, n_shingles, component_id).

    ``component_id`` is the smallest doc_id that links of at least ``percent``
    reach from the document, itself included.
    """
    ship_package(docs.sparkSession)
    signed = checkpointed(_signatures(docs, shingle_words))
    classes = checkpointed(signed.filter("n_shingles > 0").groupBy("set_a", "set_b").agg(
        F.min("doc_id").alias("rep"), F.first("signature").alias("signature"), F.first("bands").alias("bands")))

    # places in buckets that at least two classes share
    places = classes.select("rep", F.explode("bands").alias("band"))
    shared = places.groupBy("band").agg(F.count("*").alias("n"), F.min("rep").alias("first")).filter("n > 1").drop("n")
    places = checkpointed(places.join(shared, "band"))
    signatures = classes.select("rep", "signature").join(places.select("rep").distinct(), "rep", "left_semi")
    sets = checkpointed(_sets(docs, places.select(F.col("rep").alias("doc_id")).distinct(), shingle_words))
    least = percent / 100 - MARGIN

    of_a = signatures.select(F.col("rep").alias("a"), F.col("signature").alias("sig_a"))
    of_b = signatures.select(F.col("rep").alias("b"), F.col("signature").alias("sig_b"))
    firsts = places.filter("rep <> first").select(F.col("first").alias("a"), F.col("rep").alias("b")).distinct()
    best = firsts.join(of_a, "a").join(of_b, "b").withColumn("near", _estimate(F.col("sig_a"), F.col("sig_b"))).filter(
        F.col("near") >= least).groupBy("b").agg(F.max(F.struct("near", "a")).alias("best")).select("best.a", "b")
    links = checkpointed(_confirmed(best, sets, percent))
    # every document has one such link at most, to a smaller id; following it four steps finds most groups,
    # and a group found in parts only leaves more to compare
    up = links.select(F.col("b").alias("rep"), F.col("a").alias("component"))
    for _ in range(2):
        further = up.toDF("component", "next")
        up = up.join(further, "component", "left").select("rep", F.coalesce("next", "component").alias("component"))

    # whatever still lies in one bucket but in different groups is compared
    grouped = checkpointed(places.select("band", "rep").join(up, "rep", "left").withColumn(
        "component", F.coalesce("component", "rep")))
    mixed = checkpointed(grouped.groupBy("band", "component").count().groupBy("band").agg(
        F.sum("count").alias("n"), F.count("*").alias("groups"),
        F.max(F.struct("count", "component"))["component"].alias("pivot")).filter("groups > 1"))
    small = grouped.join(mixed.filter(F.col("n") <= small_bucket).select("band"), "band")
    rest = _placed_links(small, signatures, sets, percent)
    large = mixed.filter(F.col("n") > small_bucket).select("band", "pivot")
    rest = rest.unionByName(_pivot_links(grouped, large, sets, percent))
    groups = connected_components(links.unionByName(rest).toDF("src", "dst"))

    filled = signed.filter("n_shingles > 0").join(classes.select("set_a", "set_b", "rep"), ["set_a", "set_b"]).join(
        groups.withColumnRenamed("node", "rep"), "rep", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "rep").alias("component_id"))
    return filled.unionByName(signed.filter("n_shingles = 0").select(
        "doc_id", "n_shingles", F.col("doc_id").alias("component_id")))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group left: the one with the smallest doc_id.

    Rows that repeat both doc_id and text are left once.
    """
    found = near_duplicates(docs, shingle_words, percent).filter("doc_id IS NOT NULL").groupBy("doc_id").agg(
        F.count("*").alias("n"), F.max(F.col("component_id") != F.col("doc_id")).alias("dropped"))
    special = checkpointed(found.filter("dropped OR n > 1"))
    repeated = docs.join(special.filter("NOT dropped").select("doc_id"), "doc_id", "left_semi").select(*docs.columns)
    once = repeated.withColumn("_text_key", F.xxhash64("text")).dropDuplicates(["doc_id", "_text_key"]).drop("_text_key")
    return docs.join(special, "doc_id", "left_anti").select(*docs.columns).unionByName(once)
