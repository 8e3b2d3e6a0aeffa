"""Tables as Parquet folders under one root, with three write disciplines.

* Snapshot tables (silver, gold, enriched) are replaced whole: each write goes to a
  new numbered version folder, and the newest version holding Spark's ``_SUCCESS``
  marker is current.  A stopped write leaves no partial table visible, and a table
  can be rebuilt from itself (upsert) because readers never see a half-written one.
* Drop-partitioned tables (bronze, quarantine) are partitioned by ``_batch_id`` and
  written with dynamic partition overwrite.  A batch load replaces the whole drop, however
  it came before.  A column ``_part`` says which micro-batch of a stream brought a row, so
  that a stream adds to what it brought of the drop and a repeated micro-batch replaces its own rows.
* Logs (audit, quality results, run summary) are append-only with a fixed schema.

File-system calls go through Hadoop's FileSystem API, so roots may be on any
cluster file system.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

VERSION_PREFIX = "version-"


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._made_versions: dict[str, list[str]] = {}
        self._rows: dict[str, int] = {}  # of versions written or counted here; versions never change
        self._schemas: dict[str, T.StructType] = {}  # of versions written here, which then needn't be looked up in their files

    # ---- file system ---------------------------------------------------------------
    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), p

    def _exists(self, path: str) -> bool:
        fs, p = self._fs(path)
        return fs.exists(p)

    def _children(self, path: str) -> list[str]:
        fs, p = self._fs(path)
        if not fs.exists(p):
            return []
        return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]

    def _delete(self, path: str) -> None:
        fs, p = self._fs(path)
        fs.delete(p, True)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    # ---- snapshot tables -----------------------------------------------------------
    def _versions(self, name: str) -> list[int]:
        out = []
        for child in self._children(self.path(name)):
            if child.startswith(VERSION_PREFIX) and child[len(VERSION_PREFIX):].isdigit():
                out.append(int(child[len(VERSION_PREFIX):]))
        return sorted(out)

    def _version_path(self, name: str, v: int) -> str:
        return f"{self.path(name)}/{VERSION_PREFIX}{v:08d}"

    def current_path(self, name: str) -> str | None:
        for v in reversed(self._versions(name)):
            path = self._version_path(name, v)
            if self._exists(f"{path}/_SUCCESS"):
                return path
        return None

    def exists(self, name: str) -> bool:
        return self.current_path(name) is not None or self._exists(f"{self.path(name)}/_SUCCESS")

    def read(self, name: str) -> DataFrame | None:
        """Current version of a snapshot table, or None when it was never written."""
        path = self.current_path(name)
        return None if path is None else self._read_version(path)

    def _read_version(self, path: str) -> DataFrame:
        known = self._schemas.get(path)
        return (self.spark.read if known is None else self.spark.read.schema(known)).parquet(path)

    def read_versions(self, name: str) -> Iterator[DataFrame]:
        """Complete versions still kept, the current one first."""
        for v in reversed(self._versions(name)):
            if self._exists(f"{self._version_path(name, v)}/_SUCCESS"):
                yield self.spark.read.parquet(self._version_path(name, v))

    def replace(self, name: str, df: DataFrame) -> int:
        """Write ``df`` as the new current version; returns the rows written (observed, not recounted)."""
        versions = self._versions(name)
        v = (versions[-1] + 1) if versions else 1
        path = self._version_path(name, v)
        obs = Observation(f"rows_{name}_{v}")
        df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").parquet(path)
        made = self._made_versions.setdefault(name, [])
        made.append(path)
        # Versions this store wrote earlier in the same run and that are now three behind are
        # removed; the previous ones stay for readers still holding them and for repeated epochs.
        while len(made) > 3:
            self._delete(made.pop(0))
        self._schemas[path] = df.schema
        self._rows[path] = int(obs.get["rows"])
        return self._rows[path]

    def empty_older(self, name: str) -> None:
        """Overwrite every version but the current one with no rows, where old values must not survive."""
        current, schema = self.current_path(name), self.read(name).schema
        for v in self._versions(name):
            if self._version_path(name, v) != current:
                self.spark.createDataFrame([], schema).write.mode("overwrite").parquet(self._version_path(name, v))

    def count(self, name: str) -> int:
        """Rows of the current version; 0 for a table never written."""
        path = self.current_path(name)
        if path is None:
            return 0
        if path not in self._rows:
            self._rows[path] = self.spark.read.parquet(path).count()
        return self._rows[path]

    # ---- drop-partitioned tables ---------------------------------------------------
    def write_partitions(self, name: str, df: DataFrame, partition_col: str = "_batch_id", part: str | None = None) -> int:
        """Replace the partitions present in ``df``; others stay.  Returns the rows of ``df``.

        With ``part`` (a stream's micro-batch), rows that other parts brought to these partitions stay too.  Rows read
        from the table itself keep their own ``_part``.
        """
        obs = Observation(f"rows_{name}_{id(df)}")
        rows = df.observe(obs, F.count(F.lit(1)).alias("rows"))
        if "_part" not in df.columns:
            rows = rows.withColumn("_part", F.lit(part).cast("string"))
        before = self.partition_values(name, partition_col) if part is not None else set()
        if before:
            # One value per drop of the micro-batch.  Drops are mostly new, and then nothing stored is read or shuffled.
            again = before & {row[0] for row in df.select(partition_col).distinct().collect()}
            if again:
                schema = T.StructType([f for f in rows.schema if f.name != partition_col] + [T.StructField(partition_col, T.StringType())])
                there = self.read_partitioned(name, schema, sorted(again))
                rows = rows.unionByName(there.where(F.col("_part") != part))
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(partition_col)
             .parquet(self.path(name)))
        return int(obs.get["rows"])

    def _partition_folders(self, name: str, partition_col: str) -> dict[str, str]:
        """Partition value -> folder name (folder names are path-escaped by Spark)."""
        prefix = f"{partition_col}="
        return {unquote(c[len(prefix):]): c for c in self._children(self.path(name)) if c.startswith(prefix)}

    def partition_values(self, name: str, partition_col: str = "_batch_id") -> set[str]:
        """Values of the partitions present."""
        return set(self._partition_folders(name, partition_col))

    def read_partitioned(self, name: str, schema: T.StructType, drops: Collection[str] | None = None) -> DataFrame | None:
        """A drop-partitioned table read with its declared schema (partition values stay strings).

        With ``drops``, only their folders are opened, so that reading one drop doesn't take longer with each drop before it.
        """
        if not self._exists(self.path(name)):
            return None
        reader, paths = self.spark.read.schema(schema), [self.path(name)]
        if drops is not None:
            folders = self._partition_folders(name, "_batch_id")
            paths = [f"{self.path(name)}/{folders[d]}" for d in drops if d in folders]
            if not paths:
                return self.spark.createDataFrame([], schema)
            reader = reader.option("basePath", self.path(name))
        return reader.parquet(*paths).select(*schema.names)

    # ---- append-only logs ------------------------------------------------------------
    def append(self, name: str, df: DataFrame, schema: T.StructType) -> int:
        """Append rows with exactly ``schema``: extra columns are rejected, missing ones become NULL."""
        extra = [c for c in df.columns if c not in schema.names]
        if extra:
            raise ValueError(f"{name}: columns not in the log schema: {', '.join(extra)}")
        shaped = df.select(*[(F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                             for f in schema])
        if not self._exists(self.path(name)):
            self.spark.createDataFrame([], schema).write.mode("append").parquet(self.path(name))
        obs = Observation(f"rows_{name}_{id(df)}")
        shaped.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("append").parquet(self.path(name))
        return int(obs.get["rows"])

    def ensure_log(self, name: str, schema: T.StructType) -> None:
        if not self._exists(self.path(name)):
            self.spark.createDataFrame([], schema).write.mode("append").parquet(self.path(name))

    def read_log(self, name: str, schema: T.StructType) -> DataFrame:
        if not self._exists(self.path(name)):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.path(name))


class DuplicateKeyError(ValueError):
    pass


def keyed_upsert(store: TableStore, name: str, updates: DataFrame, keys: list[str],
                 check_unique: bool = True) -> int:
    """Replace matched rows, insert the rest, delete nothing; create the table if absent.

    An update set holding a key twice is rejected.  NULL keys never match (plain
    equality), so they are always inserted.  The new version replaces the target only
    after it is fully written.
    """
    store.replace(f"work/updates/{name}", updates)  # planned and computed once, read several times
    updates = store.read(f"work/updates/{name}")
    if check_unique:
        keyed = updates
        for k in keys:
            keyed = keyed.filter(F.col(k).isNotNull())
        if keyed.groupBy(*keys).count().filter(F.col("count") > 1).limit(1).count() > 0:
            raise DuplicateKeyError(f"{name}: the update set holds a key more than once")
    return upsert_stored(store, name, updates, keys)


def upsert_stored(store: TableStore, name: str, updates: DataFrame, keys: list[str]) -> int:
    """:func:`keyed_upsert` of updates that are stored already and hold each key once."""
    target = store.read(name)
    if target is None:
        return store.replace(name, updates)
    # left_anti on plain equality: target rows with NULL keys never match and stay.
    kept = target.join(updates.select(*keys), keys, "left_anti")
    return store.replace(name, kept.unionByName(updates.select(*target.columns)))
