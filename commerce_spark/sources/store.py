"""A folder of versioned tables that jobs publish to and readers query by name.

Snapshot tables are replaced as a whole: each publish writes a new version
folder, and readers take the newest version whose write committed (Spark's
``_SUCCESS`` marker), so a reader never sees a partly written table and a failed
run leaves the previous version in place. Append tables are the union of all
committed batches; callers drop rows already present before appending, which
makes reruns and restarts insert nothing twice.

Nothing is ever deleted here: old versions stay until an operator removes them.
"""

from __future__ import annotations

import hashlib
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from ..session import storage_root


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def child_folders(spark: SparkSession, folder: str, prefix: str) -> list[str]:
    """Names of the folders in ``folder`` that begin with ``prefix``."""
    fs, hpath = _fs(spark, folder)
    names = [s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory()]
    return sorted(n for n in names if n.startswith(prefix))


def _committed_children(spark: SparkSession, folder: str, prefix: str) -> list[str]:
    fs, hpath = _fs(spark, folder)
    if not fs.exists(hpath):
        return []
    jvm = spark.sparkContext._jvm
    names = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix):
            marker = jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if fs.exists(marker):
                names.append(name)
    return sorted(names)


# Version of the folder layout under the storage root. Raise it whenever a job changes
# what it keeps there (table names, stream state, checkpoints), so outputs and stream
# checkpoints written by an older layout are never resumed by newer code.
LAYOUT_VERSION = 5


def new_stamp() -> str:
    # Sortable by time; the random suffix keeps concurrent writers apart.
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


class TableStore:
    """Versioned Parquet tables under one folder (by default the checkpoint folder)."""

    def __init__(self, spark: SparkSession, scope: str = "", root: str | None = None):
        """``scope`` names the data set the tables derive from (for jobs, the extracts
        folder), so jobs over different extracts never share tables."""
        self.spark = spark
        base = (root or f"{storage_root(spark)}/commerce_tables").rstrip("/")
        tag = hashlib.sha1(scope.encode()).hexdigest()[:12] if scope else "default"
        self.root = f"{base}/layout-{LAYOUT_VERSION}/{tag}"

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    # snapshot tables -------------------------------------------------------------
    def publish(self, df: DataFrame, name: str, partition_by: list[str] | None = None,
                sort_within: list[str] | None = None) -> DataFrame:
        """Write ``df`` as the new version of ``name`` and return it read back."""
        target = f"{self.path(name)}/v={new_stamp()}"
        if sort_within:
            df = df.sortWithinPartitions(*sort_within)
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(target)
        return self.spark.read.parquet(target)

    def publish_together(self, parts: dict[str, DataFrame], name: str) -> dict[str, DataFrame]:
        """Write several tables as one version of ``name``, committed once all are complete,
        so a reader sees either all of them or none. Returns them read back."""
        target = f"{self.path(name)}/v={new_stamp()}"
        for part, df in parts.items():
            df.write.mode("errorifexists").parquet(f"{target}/{part}")
        fs, marker = _fs(self.spark, f"{target}/_SUCCESS")
        fs.create(marker).close()
        return {part: self.spark.read.parquet(f"{target}/{part}") for part in parts}

    def publish_text(self, lines: DataFrame, name: str) -> str:
        """Write a one-column string DataFrame as a new version of a text table (for
        example JSON lines) and return the version's folder."""
        target = f"{self.path(name)}/v={new_stamp()}"
        lines.write.mode("errorifexists").text(target)
        return target

    def read(self, name: str, part: str = "") -> DataFrame:
        """The newest version of ``name``; ``part`` picks one of the tables published together."""
        versions = _committed_children(self.spark, self.path(name), "v=")
        if not versions:
            raise FileNotFoundError(f"table {name} has no committed version under {self.root}")
        return self.spark.read.parquet(f"{self.path(name)}/{versions[-1]}/{part}")

    def exists(self, name: str) -> bool:
        return bool(_committed_children(self.spark, self.path(name), "v="))

    def is_current(self, name: str, source: str) -> bool:
        """Whether ``name`` exists and was published after ``source`` last changed."""
        if not self.exists(name):
            return False
        published_ns = int(self.latest_path(name).rsplit("v=", 1)[1].split("-")[0])
        fs, path = _fs(self.spark, source)
        return published_ns // 1_000_000 > fs.getFileStatus(path).getModificationTime()

    def latest_path(self, name: str) -> str:
        versions = _committed_children(self.spark, self.path(name), "v=")
        return f"{self.path(name)}/{versions[-1]}"

    # append tables ---------------------------------------------------------------
    def append(self, df: DataFrame, name: str, batch_id: int | None = None) -> None:
        """Append ``df`` as one batch. With ``batch_id`` (a stream's micro-batch id) the
        append is idempotent: a batch already committed under that id is not written
        again, so a replayed micro-batch adds nothing."""
        if batch_id is None:
            df.write.mode("errorifexists").parquet(f"{self.path(name)}/batch={new_stamp()}")
            return
        prefix = f"batch=e{batch_id:020d}-"
        if _committed_children(self.spark, self.path(name), prefix):
            return
        df.write.mode("errorifexists").parquet(f"{self.path(name)}/{prefix}{new_stamp()}")

    def read_appended(self, name: str, schema, after: int = -1) -> DataFrame:
        """All batches of ``name``; of a stream's micro-batches only those with an id above ``after``."""
        oldest = f"batch=e{after + 1:020d}"
        batches = [b for b in _committed_children(self.spark, self.path(name), "batch=")
                   if not b.startswith("batch=e") or b >= oldest]
        # a micro-batch id committed twice (two racing attempts) counts once
        seen, kept = set(), []
        for b in batches:
            key = b.split("-", 1)[0] if b.startswith("batch=e") else b
            if key not in seen:
                seen.add(key)
                kept.append(b)
        if not kept:
            return self.spark.createDataFrame([], schema)
        paths = [f"{self.path(name)}/{b}" for b in kept]
        return self.spark.read.schema(schema).parquet(*paths)
