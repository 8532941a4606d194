"""Bill-of-lading uploads: size check, catalogue by content hash, triage, search and metrics.

Scanning and text extraction are done by external tools; their results arrive as columns of
``bol_uploads`` (scan_result, ocr_status, ocr_text) and these jobs act on them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.functions.text import ASCII_NON_WORD, UNICODE_NON_ALNUM, words
from quayside.sources.tables import read_table

MAX_UPLOAD_BYTES = 52_428_800  # 50 MiB
SEARCH_TERMS = ["frozen", "machinery"]


def uploads(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    return read_table(spark, data_dir, "bol_uploads", columns)


def size_check(df: DataFrame, max_bytes: int = MAX_UPLOAD_BYTES) -> DataFrame:
    """Adds ``reject``: EMPTY, TOO_LARGE or null for an accepted upload."""
    return df.withColumn(
        "reject",
        F.when(F.col("size_bytes") <= 0, "EMPTY").when(F.col("size_bytes") > max_bytes, "TOO_LARGE"),
    )


def catalogue(accepted: DataFrame) -> DataFrame:
    """One entry per content hash: the first upload by (uploaded_at, document_id) and copies."""
    return accepted.groupBy("content_hash").agg(
        F.min(F.struct("uploaded_at", "document_id", "object_key", "size_bytes")).alias("f"),
        F.count(F.lit(1)).alias("copies"),
    ).select(
        "content_hash",
        F.col("f.document_id").alias("document_id"),
        F.col("f.object_key").alias("object_key"),
        F.col("f.size_bytes").alias("size_bytes"),
        F.col("f.uploaded_at").alias("uploaded_at"),
        "copies",
    )


def document_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uploads within the size limit catalogued once per content hash."""
    u = size_check(uploads(spark, data_dir, ["document_id", "content_hash", "object_key", "size_bytes", "uploaded_at"]))
    return catalogue(u.where(F.col("reject").isNull()))


def triage_outcome() -> F.Column:
    return (
        F.when(F.col("scan_result") == "INFECTED", "QUARANTINE")
        .when(F.col("scan_result").isNull(), "PENDING")
        .when(F.col("ocr_status").isNull() | F.col("ocr_status").isin("FAILED", "LOW_CONFIDENCE"), "MANUAL_REVIEW")
        .otherwise("READY")
    )


def document_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each upload marked QUARANTINE, PENDING, MANUAL_REVIEW or READY from its scan and OCR."""
    u = uploads(spark, data_dir, ["document_id", "booking_id", "scan_result", "ocr_status"])
    return u.select("document_id", "booking_id", triage_outcome().alias("outcome"))


def ready_events(triaged: DataFrame) -> DataFrame:
    """A DocumentReady event per READY document, keyed by booking."""
    return triaged.where(F.col("outcome") == "READY").select(
        F.col("booking_id").cast("string").alias("key"),
        F.to_json(F.struct(F.lit("DocumentReady").alias("type"), "document_id", "booking_id")).alias("value"),
    )


def process(u: DataFrame) -> DataFrame:
    """Stage per upload: REJECTED, DUPLICATE (of the first copy) or the triage outcome."""
    checked = size_check(u)
    first = (
        checked.where(F.col("reject").isNull())
        .groupBy("content_hash")
        .agg(F.min(F.struct("uploaded_at", "document_id")).alias("_f"))
    )
    d = checked.join(first, "content_hash", "left")
    dup = F.col("reject").isNull() & (F.col("_f.document_id") != F.col("document_id"))
    stage = F.when(F.col("reject").isNotNull(), "REJECTED").when(dup, "DUPLICATE").otherwise(triage_outcome())
    return d.select(
        "document_id", stage.alias("stage"), F.when(dup, F.col("_f.document_id")).alias("duplicate_of")
    )


def document_processing(spark: SparkSession, data_dir: str) -> DataFrame:
    """End-to-end stage of every upload: size check, dedup by content, then triage."""
    u = uploads(spark, data_dir, ["document_id", "content_hash", "size_bytes", "uploaded_at", "scan_result", "ocr_status"])
    return process(u)


def postings(docs: DataFrame, terms: list[str] | None = None) -> DataFrame:
    """(document_id, term, tf) for the documents' extracted text, optionally only ``terms``.

    Filtering to the query terms right after tokenising keeps the shuffle to the postings
    that matter.
    """
    toks = docs.select("document_id", F.explode(words(F.col("ocr_text"), UNICODE_NON_ALNUM)).alias("term"))
    if terms is not None:
        toks = toks.where(F.col("term").isin(terms))
    return toks.groupBy("document_id", "term").agg(F.count(F.lit(1)).alias("tf"))


def tfidf_search(docs: DataFrame, terms: list[str], k: int) -> DataFrame:
    """Top k documents by sum of tf * ln(N / df) over the query terms, ties by document_id."""
    n_docs = docs.count()  # one number; df per term is a tiny table (one row per query term)
    post = postings(docs, terms)
    dfreq = post.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    scored = (
        post.join(F.broadcast(dfreq), "term")
        .groupBy("document_id")
        .agg(F.sum(F.col("tf") * F.log(F.lit(float(n_docs)) / F.col("df"))).alias("score"))
        .where(F.col("score") > 0)
    )
    top = scored.orderBy(F.col("score").desc(), F.col("document_id").asc()).limit(k)
    w = Window.orderBy(F.col("score").desc(), F.col("document_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "document_id", "score")


def document_text_search(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Documents ranked by TF-IDF relevance to the query 'frozen machinery'."""
    docs = uploads(spark, data_dir, ["document_id", "ocr_text"]).where(F.col("ocr_text").isNotNull())
    return tfidf_search(docs, SEARCH_TERMS, k)


def ocr_word_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts over all extracted text (ASCII word characters, lower-cased)."""
    u = uploads(spark, data_dir, ["ocr_text"]).where(F.col("ocr_text").isNotNull())
    return (
        u.select(F.explode(words(F.col("ocr_text"), ASCII_NON_WORD)).alias("word"))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def _seconds(a, b):
    return (F.unix_micros(b) - F.unix_micros(a)) / F.lit(1e6)


def document_flow_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily uploads, indexing success, quarantines, OCR failures, extraction time, index lag.

    Uploads are a few thousand a day, so an exact percentile per day holds one day's values.
    """
    u = uploads(
        spark,
        data_dir,
        ["uploaded_at", "indexed_at", "scan_result", "ocr_status", "scanned_at", "extracted_at"],
    )
    extract = F.when(F.col("scanned_at").isNotNull() & F.col("extracted_at").isNotNull(), _seconds(F.col("scanned_at"), F.col("extracted_at")))
    lag = F.when(F.col("extracted_at").isNotNull() & F.col("indexed_at").isNotNull(), _seconds(F.col("extracted_at"), F.col("indexed_at")))
    agg = u.groupBy(F.to_date("uploaded_at").alias("day")).agg(
        F.count(F.lit(1)).alias("uploads"),
        F.count("indexed_at").alias("indexed"),
        F.count_if(F.col("scan_result") == "INFECTED").alias("quarantined"),
        F.count_if(F.col("ocr_status") == "FAILED").alias("ocr_failed"),
        F.percentile(extract, 0.5).alias("p50_extract_s"),
        F.percentile(lag, 0.95).alias("p95_index_lag_s"),
    )
    return agg.select(
        "day",
        "uploads",
        "indexed",
        (F.col("indexed") / F.col("uploads")).alias("success_rate"),
        "quarantined",
        "ocr_failed",
        "p50_extract_s",
        "p95_index_lag_s",
    )



# --- reference SQL (DuckDB) over the landed tables, used to test the jobs above -------------

DOCUMENT_CATALOG_SQL = """
SELECT content_hash, arg_min(document_id, (uploaded_at, document_id)) AS document_id,
       arg_min(object_key, (uploaded_at, document_id)) AS object_key,
       arg_min(size_bytes, (uploaded_at, document_id)) AS size_bytes,
       MIN(uploaded_at) AT TIME ZONE 'UTC' AS uploaded_at, COUNT(*) AS copies
FROM bol_uploads WHERE size_bytes > 0 AND size_bytes <= 52428800 GROUP BY content_hash
"""

_TRIAGE = """
  CASE WHEN scan_result = 'INFECTED' THEN 'QUARANTINE'
       WHEN scan_result IS NULL THEN 'PENDING'
       WHEN ocr_status IS NULL OR ocr_status IN ('FAILED', 'LOW_CONFIDENCE') THEN 'MANUAL_REVIEW'
       ELSE 'READY' END"""

DOCUMENT_TRIAGE_SQL = f"""
SELECT document_id, booking_id, {_TRIAGE} AS outcome FROM bol_uploads
"""

DOCUMENT_PROCESSING_SQL = f"""
WITH firsts AS (
  SELECT content_hash, arg_min(document_id, (uploaded_at, document_id)) AS first_id
  FROM bol_uploads WHERE size_bytes > 0 AND size_bytes <= 52428800 GROUP BY content_hash
)
SELECT u.document_id,
  CASE WHEN u.size_bytes <= 0 OR u.size_bytes > 52428800 THEN 'REJECTED'
       WHEN f.first_id <> u.document_id THEN 'DUPLICATE'
       ELSE {_TRIAGE.replace("scan_result", "u.scan_result").replace("ocr_status", "u.ocr_status")} END AS stage,
  CASE WHEN u.size_bytes > 0 AND u.size_bytes <= 52428800 AND f.first_id <> u.document_id THEN f.first_id END AS duplicate_of
FROM bol_uploads u LEFT JOIN firsts f ON u.content_hash = f.content_hash
"""

OCR_WORD_FREQUENCY_SQL = """
SELECT word, COUNT(*) AS n
FROM (SELECT UNNEST(regexp_split_to_array(lower(ocr_text), '\\W+')) AS word FROM bol_uploads WHERE ocr_text IS NOT NULL)
WHERE word <> '' GROUP BY word
"""

DOCUMENT_FLOW_METRICS_SQL = """
SELECT CAST(uploaded_at AT TIME ZONE 'UTC' AS DATE) AS day, COUNT(*) AS uploads, COUNT(indexed_at) AS indexed,
       COUNT(indexed_at) / COUNT(*) AS success_rate,
       COUNT(*) FILTER (WHERE scan_result = 'INFECTED') AS quarantined,
       COUNT(*) FILTER (WHERE ocr_status = 'FAILED') AS ocr_failed,
       quantile_cont((epoch_us(extracted_at) - epoch_us(scanned_at)) / 1e6, 0.5) AS p50_extract_s,
       quantile_cont((epoch_us(indexed_at) - epoch_us(extracted_at)) / 1e6, 0.95) AS p95_index_lag_s
FROM bol_uploads GROUP BY CAST(uploaded_at AT TIME ZONE 'UTC' AS DATE)
"""

DOCUMENT_TEXT_SEARCH_SQL = """
WITH docs AS (SELECT document_id, ocr_text FROM bol_uploads WHERE ocr_text IS NOT NULL),
n AS (SELECT COUNT(*) AS n FROM docs),
toks AS (
  SELECT document_id, t AS term
  FROM (SELECT document_id, UNNEST(regexp_split_to_array(lower(ocr_text), '[^\\p{L}\\p{Nd}]+')) AS t FROM docs)
  WHERE t IN ('frozen', 'machinery')
),
tf AS (SELECT document_id, term, COUNT(*) AS tf FROM toks GROUP BY document_id, term),
df AS (SELECT term, COUNT(*) AS df FROM tf GROUP BY term),
scored AS (
  SELECT tf.document_id, SUM(tf.tf * ln(n.n / df.df)) AS score FROM tf JOIN df USING (term), n
  GROUP BY tf.document_id HAVING SUM(tf.tf * ln(n.n / df.df)) > 0
)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY score DESC, document_id) AS INTEGER) AS rank, document_id, score
FROM scored QUALIFY rank <= 20
"""


def run_document_processing(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """Write every output of document processing under ``out_dir`` and return their paths.

    catalogue (one entry per content hash), rejected uploads with reason, quarantine list,
    manual review queue, search postings of READY documents and DocumentReady events keyed
    by booking.  Everything is keyed by content hash or document id, so rerunning over the
    same uploads writes the same contents.
    """
    u = uploads(spark, data_dir)
    checked = size_check(u)
    stages = process(u)
    paths = {name: f"{out_dir}/{name}" for name in ["catalogue", "rejected", "quarantine", "manual_review", "postings", "ready_events"]}
    catalogue(checked.where(F.col("reject").isNull())).write.mode("overwrite").parquet(paths["catalogue"])
    checked.where(F.col("reject").isNotNull()).select("document_id", "size_bytes", "reject").write.mode(
        "overwrite"
    ).parquet(paths["rejected"])
    staged = u.join(stages, "document_id")
    staged.where(F.col("stage") == "QUARANTINE").select("document_id", "booking_id", "object_key").write.mode(
        "overwrite"
    ).parquet(paths["quarantine"])
    staged.where(F.col("stage") == "MANUAL_REVIEW").select("document_id", "booking_id", "ocr_status").write.mode(
        "overwrite"
    ).parquet(paths["manual_review"])
    ready = staged.where(F.col("stage") == "READY")
    postings(ready.where(F.col("ocr_text").isNotNull())).repartition("term").write.mode("overwrite").parquet(
        paths["postings"]
    )
    ready_events(ready.select("document_id", "booking_id", F.lit("READY").alias("outcome"))).write.mode(
        "overwrite"
    ).parquet(paths["ready_events"])
    return paths
