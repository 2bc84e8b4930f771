"""Message files on disk: a folder tree of ``*.eml`` files, or one named file.

Listing and reading are Spark's ``binaryFile`` source: the listing is distributed,
and the name filter is applied while listing. The source leaves out empty and
unreadable files, so the listing is joined to what was read: each listed file has
a row, with empty content if there was nothing to read. Hidden names (``_x``,
``.x``) are not listed.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _qualified(spark: SparkSession, path: str) -> str:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(p).toString().rstrip("/")


def scan_eml(spark: SparkSession, root: str, single_file: bool = False) -> DataFrame:
    """(file_path, file_name, length, content) for every '.eml' file below ``root``.

    The name filter is case-sensitive ('.EML' and '.msg' files are not read).
    With ``single_file`` the one named file is read whatever its extension.
    ``file_path`` is the path below ``root`` (with a leading '/').
    """
    reader = (spark.read.format("binaryFile")
              .option("ignoreCorruptFiles", "true").option("ignoreMissingFiles", "true"))
    if single_file:
        files = reader.load(root)
        prefix = _qualified(spark, root).rsplit("/", 1)[0]
    else:
        files = reader.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.eml").load(root)
        prefix = _qualified(spark, root)
    rel = F.substring(F.col("path"), len(prefix) + 1, 1 << 30)
    local = lambda path: F.regexp_replace(path, "^file:/+", "file:/")  # the listing and the rows write it differently
    listed = spark.createDataFrame([(unquote(f),) for f in files.inputFiles()], "path string").select(local("path").alias("path"))
    files = listed.join(files.withColumn("path", local("path")), "path", "left").select(
        "path", F.coalesce("length", F.lit(0)).alias("length"), F.coalesce("content", F.lit(b"")).alias("content"))
    return files.select(
        rel.alias("file_path"), F.substring_index("path", "/", -1).alias("file_name"),
        F.col("length"), F.col("content"))


def as_raw_mail(files: DataFrame) -> DataFrame:
    """Scanned files as a raw mail table keyed by their path."""
    return files.select(F.col("file_path").alias("message_id"), "file_path", "file_name", "content")
