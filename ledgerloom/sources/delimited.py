"""Delimited record files: raw lines with their file name and line number.

A loader judges every line by its text, so lines are read as text (never through the CSV
reader, which cannot keep the raw line beside a failed parse) and split later by
``ledgerloom.operators.lines``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_line_files(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read text files as (source_file, line_no, raw_line), line numbers from 1.

    ``path`` is a file, a folder or a pattern, or a list of them; one that finds nothing is an error at once.  ``source_file`` is the full path, because files
    in different folders may share a name.

    Files are read in the usual byte-range splits, so a large file spreads over many tasks.
    Only a newline ends a line (a carriage return stays in the raw line).  A line's number
    is its position within its split plus the line count of the file's earlier splits: the
    positions come from the row order inside each task, and only one row per split (its
    line count and first position) is aggregated and joined back.
    """
    lines = (spark.read.option("lineSep", "\n").text(path)
             .select(F.col("_metadata.file_path").alias("source_file"),
                     F.col("_metadata.file_block_start").alias("_block"),
                     F.monotonically_increasing_id().alias("_pos"),
                     F.col("value").alias("raw_line")))
    blocks = (lines.groupBy("source_file", "_block")
              .agg(F.count(F.lit(1)).alias("_lines"), F.min("_pos").alias("_first")))
    earlier = Window.partitionBy("source_file").orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = blocks.select("source_file", "_block", "_first",
                            F.coalesce(F.sum("_lines").over(earlier), F.lit(0)).alias("_offset"))
    return (lines.join(offsets, ["source_file", "_block"])
            .select("source_file",
                    (F.col("_offset") + F.col("_pos") - F.col("_first") + 1).cast("bigint")
                    .alias("line_no"),
                    "raw_line"))
