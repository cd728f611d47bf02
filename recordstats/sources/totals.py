"""A keyed totals table updated by batches, one atomic snapshot per batch.

Each applied batch produces a complete new snapshot folder named after a
sequence number and the batch id; it is written to a staging folder and
renamed into place, so readers see either the old or the new totals. Each
snapshot lists the ids of all batches in it, so applying a batch again (for
instance after a restart) changes nothing, and snapshots before the newest can be
deleted at any time.
A single writer per table is assumed.

Every apply rewrites the table: the cost grows with the number of keys, not
with the number of input rows, because batches arrive pre-aggregated.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordstats.sources.files import FileSystem

_SNAPSHOT = re.compile(r"^snapshot-(\d{10})-(.+)$")
_BATCH_ID = re.compile(r"^[A-Za-z0-9_.=-]+$")

COMBINERS = {"sum": F.sum, "max": F.max, "min": F.min}


class TotalsTable:
    """Totals of ``value`` per ``keys``, combined with ``combine`` (``sum``,
    ``max`` or ``min``), stored under ``path``."""

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str], value: str, combine: str = "sum"):
        if combine not in COMBINERS:
            raise ValueError(f"combine must be one of {sorted(COMBINERS)}")
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.value = value
        self.combine = combine
        self._fs = FileSystem(spark, self.path)

    def _snapshots(self) -> list[tuple[int, str, str]]:
        found = []
        for name in self._fs.list_names(self.path):
            m = _SNAPSHOT.match(name)
            if m:
                found.append((int(m.group(1)), m.group(2), name))
        return sorted(found)

    def applied_batches(self) -> set[str]:
        """Ids of all batches in the totals, as the newest snapshot lists them."""
        snaps = self._snapshots()
        return {row.value for row in self.spark.read.text(f"{self.path}/{snaps[-1][2]}/batches").collect()} if snaps else set()

    def read(self) -> DataFrame | None:
        """The current totals, or None before the first batch."""
        snaps = self._snapshots()
        if not snaps:
            return None
        return self.spark.read.parquet(f"{self.path}/{snaps[-1][2]}/totals")

    def apply(self, batch: DataFrame, batch_id: str) -> bool:
        """Fold ``batch`` (rows of keys and value, pre-aggregated or not) into
        the totals as one atomic step. Returns False when ``batch_id`` was
        applied before, in which case nothing is written."""
        if not _BATCH_ID.match(batch_id):
            raise ValueError(f"batch id may hold only letters, digits and _.=-: {batch_id!r}")
        snaps = self._snapshots()
        applied = self.applied_batches()
        if batch_id in applied:
            return False
        seq = snaps[-1][0] + 1 if snaps else 1
        rows = batch.select(*self.keys, self.value)
        current = self.read()
        if current is not None:
            rows = current.select(*self.keys, self.value).unionByName(rows)
        agg = COMBINERS[self.combine]
        merged = rows.groupBy(*self.keys).agg(agg(self.value).alias(self.value))
        self._fs.mkdirs(self.path)
        staging = f"{self.path}/_staging-{uuid.uuid4().hex}"
        merged.write.parquet(f"{staging}/totals")
        ids = self.spark.createDataFrame([(b,) for b in sorted(applied | {batch_id})], "value string")
        ids.coalesce(1).write.text(f"{staging}/batches")
        target = f"{self.path}/snapshot-{seq:010d}-{batch_id}"
        if not self._fs.rename(staging, target):
            raise RuntimeError(f"could not commit snapshot {target}")
        return True
