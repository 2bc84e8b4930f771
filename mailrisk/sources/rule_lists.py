"""Rule list files: stored lines to ordered, cleaned entries.

A list line is stripped of outer white space and lower-cased; blank lines and
lines starting with '#' are dropped; repeats stay. ``pos`` is the rank of a kept
line within its list. An empty keyword list falls back to the default keywords.

Lists that the scoring rules use are configuration. :func:`list_values` brings one list to
the driver so rules can fold it into their plans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mailrisk import config

# Outer white space as Python's str.strip() sees it.
_OUTER_SPACE = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+\z"


def clean_lines(lines: DataFrame) -> DataFrame:
    """(list_name, line_no, line) rows to (list_name, pos, value), without the keyword fallback."""
    kept = (lines.dropDuplicates(["list_name", "line_no"])
            .select("list_name", "line_no",
                    F.lower(F.regexp_replace("line", _OUTER_SPACE, "")).alias("value"))
            .where((F.col("value") != "") & ~F.startswith("value", F.lit("#"))))
    # Lists are small and fixed in size, so one window per list is cheap.
    w = Window.partitionBy("list_name").orderBy("line_no")
    return kept.select("list_name", F.row_number().over(w).cast("int").alias("pos"), "value")


def load_rule_lists(spark: SparkSession, lines: DataFrame) -> DataFrame:
    """All lists, with the default keywords standing in for an empty keyword list."""
    kept = clean_lines(lines)
    defaults = spark.createDataFrame(
        [("keywords", i, k) for i, k in enumerate(config.DEFAULT_KEYWORDS, start=1)],
        "list_name string, pos int, value string")
    missing = defaults.join(kept.select("list_name").distinct(), "list_name", "left_anti")
    return kept.unionByName(missing)


def read_list_files(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """List files (one entry per line) as (list_name, line_no, line) rows.

    An unreadable file contributes no lines, so its list is empty.
    """
    frames = []
    for name, path in paths.items():
        try:
            text = spark.read.option("ignoreCorruptFiles", "true").option("ignoreMissingFiles", "true").text(path, wholetext=True)
            text.schema  # resolves the path now; a missing file raises here
        except Exception:
            continue
        frames.append(text.select(F.posexplode(F.split("value", r"\r\n|\n|\r")).alias("i", "line"))
                      .select(F.lit(name).alias("list_name"), (F.col("i") + 1).cast("int").alias("line_no"),
                              "line"))
    if not frames:
        return spark.createDataFrame([], "list_name string, line_no int, line string")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def list_table(lines: DataFrame, name: str) -> DataFrame:
    """Distinct cleaned entries of one list as a column ``value``."""
    return clean_lines(lines.where(F.col("list_name") == name)).select("value").distinct()


def list_values(lines: DataFrame, name: str) -> tuple[str, ...]:
    """Cleaned entries of one list in line order, brought to the driver.

    For lists that are part of the scoring configuration. Jobs that only look
    values up join :func:`list_table` instead, whatever its length.

    The keyword list falls back to the default keywords when it has no entries.
    """
    rows = (lines.where(F.col("list_name") == name)
            .dropDuplicates(["list_name", "line_no"])
            .select("line_no", F.lower(F.regexp_replace("line", _OUTER_SPACE, "")).alias("value"))
            .where((F.col("value") != "") & ~F.startswith("value", F.lit("#")))
            .orderBy("line_no").select("value").collect())
    values = tuple(r.value for r in rows)
    if not values and name == "keywords":
        return config.DEFAULT_KEYWORDS
    return values


def detection_config(spark: SparkSession, lines: DataFrame, base: config.DetectionConfig = config.DEFAULT_CONFIG):
    """Scoring configuration whose keywords come from the stored keyword list."""
    return base.with_keywords(list_values(lines, "keywords"))
