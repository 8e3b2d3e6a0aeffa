"""CSV drop folders: ``<root>/<batch_id>/<entity>.csv``.

Files are UTF-8 with a header; fields may be quoted, hold commas, doubled quotes,
newlines (LF or CRLF), tabs and any Unicode.  Columns are taken by header name,
every value stays a string, and empty fields read as ''.  ``multiLine`` makes a
file unsplittable, so it is enabled per feed: only free-text feeds need it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftline.contracts import contract

MULTILINE_FEEDS = {"support_feedback"}


def files_by_header(spark: SparkSession, root: str, source_file: str) -> dict[str, list[str]]:
    """Paths of a feed's files, by their header line: drops may order or omit columns differently."""
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/*/{source_file}")
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    headers: dict[str, list[str]] = {}
    for status in files.globStatus(folder) or []:  # one line of each file is read
        lines = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(files.open(status.getPath()), "UTF-8"))
        try:
            header = lines.readLine()
        finally:
            lines.close()
        if header is not None:
            headers.setdefault(header, []).append(status.getPath().toString())
    return headers


def read_csv_drops(spark: SparkSession, root: str, entity: str, multiline: bool | None = None) -> DataFrame:
    """All drops of one feed under ``root``, with ``batch_id`` from the folder name.

    Every file's columns go by its own header.  A drop folder without the feed's file contributes no
    rows, and a feed that no drop has is an empty table.
    """
    feed = contract(entity)
    ml = entity in MULTILINE_FEEDS if multiline is None else multiline
    folder = F.regexp_extract(F.col("_metadata.file_path"), rf"/([^/]+)/{feed.source_file}$", 1)
    out = spark.createDataFrame([], ", ".join(f"`{c}` string" for c in [*feed.schema.names, "batch_id"]))
    for paths in files_by_header(spark, root, feed.source_file).values():
        raw = (spark.read.option("header", True).option("multiLine", ml).option("quote", '"')
               .option("escape", '"').option("mode", "FAILFAST").option("encoding", "UTF-8")
               .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
               .csv(paths))
        cols = [F.coalesce(F.col(f"`{c}`"), F.lit("")).alias(c) if c in raw.columns else F.lit("").alias(c)
                for c in feed.schema.names]
        out = out.unionByName(raw.select(*cols, folder.alias("batch_id")))
    return out
