"""A versioned vector index kept as Parquet.

Layout below the index root::

    versions/<version>/data/          records: id, values, meta_title
    versions/<version>/quarantine/    rows refused by this build, with a reason
    versions/<version>/_VALID         JSON manifest; written last

A build writes a brand-new version folder, checks it, and only then writes the
``_VALID`` manifest.  The current index is the newest version that has one, so
a failed or stopped build -- whatever partial files it left -- is never read,
and the previous index stays current.  Dimension, metric and encoder are kept
in the manifest and as metadata on the ``values`` column.
"""

from __future__ import annotations

import json
import logging
import math
import time
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from dotsearch.functions.vectors import INDEX_DIM, INDEX_METRIC, vector_reason
from dotsearch.sources import fs

log = logging.getLogger(__name__)

VALID_MARKER = "_VALID"
INDEX_SCHEMA_DDL = "id STRING, values ARRAY<FLOAT>, meta_title STRING"


@dataclass(frozen=True)
class IndexInfo:
    version: str
    path: str
    dim: int
    metric: str
    encoder: str
    records: int
    batches: int


def batches_for(records: int, batch_size: int = 100) -> int:
    """Number of load batches of ``batch_size`` records (0 records give 0)."""
    return math.ceil(records / batch_size) if records > 0 else 0


class VectorIndex:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # -- reading -------------------------------------------------------------
    def _versions_dir(self) -> str:
        return f"{self.root}/versions"

    def valid_versions(self) -> list[str]:
        names = fs.list_names(self.spark, self._versions_dir())
        return [n for n in names if fs.exists(self.spark, f"{self._versions_dir()}/{n}/{VALID_MARKER}")]

    def current(self) -> IndexInfo | None:
        versions = self.valid_versions()
        if not versions:
            return None
        return self.info(versions[-1])

    def info(self, version: str) -> IndexInfo:
        path = f"{self._versions_dir()}/{version}"
        meta = json.loads(fs.read_text(self.spark, f"{path}/{VALID_MARKER}"))
        return IndexInfo(version, path, meta["dim"], meta["metric"], meta["encoder"],
                         meta["records"], meta["batches"])

    def read(self, version: str | None = None) -> DataFrame:
        """The records of ``version`` (default: the current one)."""
        info = self.info(version) if version else self.current()
        if info is None:
            return self.spark.createDataFrame([], INDEX_SCHEMA_DDL)
        return self.spark.read.parquet(f"{info.path}/data")

    # -- writing -------------------------------------------------------------
    def write_version(self, records: DataFrame, *, encoder: str, dim: int = INDEX_DIM,
                      metric: str = INDEX_METRIC, quarantine: DataFrame | None = None,
                      batch_size: int = 100, check_unique_ids: bool = True) -> IndexInfo:
        """Write ``records`` as a new version; make it current only if it validates.

        Validation counts rows, null ids and invalid vectors while the data is
        written (an ``Observation``, no second pass), then checks id uniqueness
        on the written id column only.
        """
        path = fs.new_folder(self._versions_dir())
        version = path.rsplit("/", 1)[1]
        meta = {"dim": dim, "metric": metric, "encoder": encoder}
        obs = Observation(f"index_write_{uuid.uuid4().hex[:8]}")
        body = records.select(
            F.col("id").cast("string").alias("id"),
            F.col("values").cast("array<float>").alias("values", metadata=meta),
            F.col("meta_title").cast("string").alias("meta_title"),
        ).observe(
            obs,
            F.count(F.lit(1)).alias("records"),
            F.count_if(F.col("id").isNull()).alias("null_ids"),
            F.count_if(vector_reason("values", dim).isNotNull()).alias("bad_vectors"),
        )
        body.write.mode("errorifexists").parquet(f"{path}/data")
        stats = obs.get
        if quarantine is not None:
            quarantine.write.mode("errorifexists").parquet(f"{path}/quarantine")
        if stats["null_ids"] or stats["bad_vectors"]:
            raise ValueError(
                f"index build refused: {stats['null_ids']} null ids, {stats['bad_vectors']} invalid vectors"
            )
        if check_unique_ids:
            written = self.spark.read.parquet(f"{path}/data").select("id")
            dupes = written.groupBy("id").count().filter(F.col("count") > 1).limit(1).count()
            if dupes:
                raise ValueError("index build refused: repeated ids")
        n = int(stats["records"])
        manifest = dict(meta, records=n, batches=batches_for(n, batch_size), created_us=time.time_ns() // 1000)
        fs.write_text(self.spark, f"{path}/{VALID_MARKER}", json.dumps(manifest))
        log.info("index %s: version %s current, %d records in %d batches of %d",
                 self.root, version, n, manifest["batches"], batch_size)
        return self.info(version)

    def purge(self) -> list[str]:
        """Delete what this program's own builds left besides the current index.

        Superseded versions and those of stopped builds go; the current version stays
        readable throughout, and folders that anything else wrote are left alone.
        Returns the deleted versions.
        """
        current = self.current()
        if current is None:
            return []
        versions = fs.list_names(self.spark, self._versions_dir())
        return [v for v in versions if v != current.version and fs.remove_own(self.spark, f"{self._versions_dir()}/{v}")]

    def quarantine(self, version: str | None = None) -> DataFrame | None:
        info = self.info(version) if version else self.current()
        if info is None or not fs.exists(self.spark, f"{info.path}/quarantine"):
            return None
        return self.spark.read.parquet(f"{info.path}/quarantine")
