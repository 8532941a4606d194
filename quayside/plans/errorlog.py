"""The delivery service's error log: written as plain text, read back line by line.

An error may span many lines, so the lines of a stack trace count one by one.  Text files of any size are split
among tasks; only the distinct lines are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.session import scratch_path
from quayside.sources.tables import read_table, text_lines

FRAME_START = "at "  # how the lines of a stack trace begin


def write_error_log(attempts: DataFrame, path: str) -> None:
    """Write the error of every delivery attempt, once each, to new UTF-8 text files with a line feed after each."""
    attempts.where(F.col("error").isNotNull()).select("attempt_id", "error").dropDuplicates(["attempt_id"]).select("error").write.text(path)


def frequent_lines(lines: DataFrame) -> DataFrame:
    """Distinct lines of a log (column ``value``) with kind, count and rank among their kind.

    Spaces and tabs at both ends are removed, and empty lines skipped.
    """
    bare = lines.select(F.btrim("value", F.lit(" \t")).alias("line")).where("line != ''")
    kind = F.when(F.startswith("line", F.lit(FRAME_START)), "FRAME").otherwise("ERROR")
    counted = bare.groupBy("line").agg(F.count(F.lit(1)).alias("n")).withColumn("kind", kind)
    # A line's rank depends on its count alone, and there are few different counts: no task sees all lines.
    above = Window.partitionBy("kind").orderBy(F.desc("n")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = counted.groupBy("kind", "n").agg(F.count(F.lit(1)).alias("lines")).select("kind", "n", (F.coalesce(F.sum("lines").over(above), F.lit(0)) + 1).cast("int").alias("rank"))
    return counted.join(ranks, ["kind", "n"]).select("line", "kind", "n", "rank")


def delivery_error_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most frequent errors and stack frames in the log of all delivery attempts."""
    path = scratch_path(spark, "delivery-errors")
    write_error_log(read_table(spark, data_dir, "delivery_attempts", ["attempt_id", "error"]), path)
    return frequent_lines(text_lines(spark, path))


# --- reference SQL (DuckDB) over the landed tables, used to test the job above --------------

DELIVERY_ERROR_LINES_SQL = r"""
WITH errors AS (SELECT attempt_id, MIN(error) AS error FROM delivery_attempts WHERE error IS NOT NULL GROUP BY attempt_id),
lines AS (SELECT trim(unnest(string_split_regex(error, '\r\n|\r|\n')), E' \t') AS line FROM errors),
counted AS (SELECT line, CASE WHEN starts_with(line, 'at ') THEN 'FRAME' ELSE 'ERROR' END AS kind, COUNT(*) AS n FROM lines WHERE line <> '' GROUP BY ALL)
SELECT line, kind, n, CAST(RANK() OVER (PARTITION BY kind ORDER BY n DESC) AS INTEGER) AS rank FROM counted
"""
