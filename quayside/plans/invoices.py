"""Monthly invoices for demurrage and detention.

Every charged period becomes one stored invoice line of the customer whose bill of lading covered the container
when the period began.  Periods that nobody can be billed for are listed for review.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators.asof import in_segment, version_intervals
from quayside.plans.tracking import DEMURRAGE_CHARGES_SQL, demurrage_charges
from quayside.session import scratch_path
from quayside.sources.sinks import append_new
from quayside.sources.tables import read_table

PERIOD = ["container_id", "kind", "start_ts"]


def billable(charges: DataFrame) -> DataFrame:
    """Closed periods with a charge, and the month in which they ended."""
    return charges.where(~F.col("open") & (F.col("charge") > 0)).select(*PERIOD, "end_ts", "charge", F.trunc("end_ts", "month").alias("month"))


def assign(periods: DataFrame, uploads: DataFrame, bookings: DataFrame) -> DataFrame:
    """The periods that have a payer, with the bill of lading and booking that name the customer.

    The container's latest clean bill at the start of the period counts; of bills uploaded at the same time, the one
    with the highest id.
    """
    clean = uploads.where((F.col("scan_result") == "CLEAN") & F.col("booking_id").isNotNull() & F.col("container_id").isNotNull())
    newest = clean.groupBy("container_id", "uploaded_at").agg(F.max(F.struct("document_id", "booking_id")).alias("bill"))
    bills = version_intervals(newest, ["container_id"], "uploaded_at", ["bill"]).alias("b")
    covered = (F.col("p.container_id") == F.col("b.container_id")) & in_segment(F.col("p.start_ts"), F.col("valid_from"), F.col("valid_to"))
    named = periods.alias("p").join(bills, covered).select("p.*", "bill.*")
    return named.join(bookings.select("booking_id", "customer_id"), "booking_id").select(*periods.columns, "document_id", "booking_id", "customer_id")


def bill(periods: DataFrame, uploads: DataFrame, bookings: DataFrame, path: str) -> None:
    """Store an invoice line for each period with a payer; periods billed before keep their line."""
    append_new(assign(periods, uploads, bookings), path, PERIOD, ["month"])


def unassigned(periods: DataFrame, lines: DataFrame) -> DataFrame:
    """Periods that are on no invoice, for review; a bill of lading that arrives later can still assign them."""
    return periods.join(lines.select(*PERIOD), PERIOD, "left_anti")


def invoices(lines: DataFrame) -> DataFrame:
    """Invoice totals per customer and month."""
    money = lambda column: F.sum(column).cast("decimal(18,2)")
    of_kind = lambda kind: money(F.when(F.col("kind") == kind, F.col("charge")).otherwise(0))
    return lines.groupBy("customer_id", "month").agg(
        of_kind("DEMURRAGE").alias("demurrage"), of_kind("DETENTION").alias("detention"), money("charge").alias("total"), F.count(F.lit(1)).alias("periods")
    )


def demurrage_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demurrage and detention billed per customer and month; lines and unassigned periods are stored beside each other."""
    path = scratch_path(spark, "invoices")
    charges_path, lines_path = f"{path}/periods", f"{path}/lines"
    billable(demurrage_charges(spark, data_dir)).write.parquet(charges_path)
    periods = spark.read.parquet(charges_path)
    bill(periods, read_table(spark, data_dir, "bol_uploads"), read_table(spark, data_dir, "bookings"), lines_path)
    schema = "container_id string, kind string, start_ts timestamp, end_ts timestamp, charge decimal(18,2), document_id long, booking_id long, customer_id long, month date"
    lines = spark.read.schema(schema).parquet(lines_path)
    unassigned(periods, lines).write.parquet(f"{path}/unassigned")
    return invoices(lines)


# --- reference SQL (DuckDB) over the landed tables, used to test the job above --------------

DEMURRAGE_INVOICES_SQL = f"""
WITH charges AS ({DEMURRAGE_CHARGES_SQL}),
payers AS (
  SELECT c.*, (SELECT arg_max(u.booking_id, (u.uploaded_at, u.document_id)) FROM bol_uploads u
               WHERE u.container_id = c.container_id AND u.scan_result = 'CLEAN' AND u.booking_id IS NOT NULL
                 AND u.uploaded_at AT TIME ZONE 'UTC' <= c.start_ts) AS booking_id
  FROM charges c WHERE NOT open AND charge > 0
)
SELECT customer_id, CAST(date_trunc('month', end_ts) AS DATE) AS month,
       CAST(SUM(CASE WHEN kind = 'DEMURRAGE' THEN charge ELSE 0 END) AS DECIMAL(18,2)) AS demurrage,
       CAST(SUM(CASE WHEN kind = 'DETENTION' THEN charge ELSE 0 END) AS DECIMAL(18,2)) AS detention,
       CAST(SUM(charge) AS DECIMAL(18,2)) AS total, COUNT(*) AS periods
FROM payers JOIN bookings USING (booking_id) GROUP BY ALL
"""
