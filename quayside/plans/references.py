"""A stored index from booking, container and vessel numbers to the bills of lading that name them.

References come from the upload's own columns, its JSON metadata and its extracted text.  The index is laid out
by kind and a hash of the reference, sorted within each file, so that a lookup opens one small folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.plans.documents import uploads
from quayside.session import scratch_path
from quayside.sources.sinks import write_new_table

BUCKETS = 32
# What stands before a reference in the text, and what the reference looks like, by kind.
IN_TEXT = {"BOOKING": ("Booking", "[0-9]+"), "CONTAINER": ("Container", "[A-Z]{4}[0-9]{7}"), "VESSEL": ("Vessel", "VSL[0-9]{5}")}
_WORD = r"[\p{L}\p{M}\p{N}_]"
_FOUND = "array<struct<kind:string,reference:string,place:string>>"


def _text_of(value: Column) -> Column:
    """A variant's text if it holds a string, else null."""
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def _references(kind: str, place: str, found: Column) -> Column:
    """An array of texts as references; white space around them and the case of letters don't count."""
    clean = lambda x: F.upper(F.trim(x)) if place != "text" else x
    return F.transform(found, lambda x: F.struct(F.lit(kind).alias("kind"), clean(x).alias("reference"), F.lit(place).alias("place")))


def document_references(docs: DataFrame) -> DataFrame:
    """kind, reference, document_id and where the reference stands, for documents that were scanned clean.

    Null and empty references, metadata that is no JSON object and fields of another type add nothing.
    """
    meta = F.try_parse_json("metadata")
    field = lambda name, kind: F.try_variant_get(meta, f"$.{name}", kind)
    spots = [
        _references("BOOKING", "columns", F.array(F.col("booking_id").cast("string"))),
        _references("CONTAINER", "columns", F.array("container_id")),
        _references("BOOKING", "metadata", F.array(_text_of(field("bookingNo", "variant")))),
        _references("CONTAINER", "metadata", F.transform(field("containers", "array<variant>"), _text_of)),
        _references("VESSEL", "metadata", F.array(_text_of(field("vessel", "variant")))),
    ]
    for kind, (word, form) in IN_TEXT.items():
        pattern = rf"(?<!{_WORD}){word}\s+({form})(?!{_WORD})"
        spots.append(_references(kind, "text", F.regexp_extract_all("ocr_text", F.lit(pattern), F.lit(1))))
    every = F.concat(*[F.coalesce(s, F.array()).cast(_FOUND) for s in spots])
    clean = docs.where(F.col("scan_result") == "CLEAN").select("document_id", F.inline(every))
    rows = clean.where(F.col("reference") != "")
    place = lambda name: F.bool_or(F.col("place") == name).alias(f"in_{name}")
    return rows.groupBy("kind", "reference", "document_id").agg(place("columns"), place("metadata"), place("text"))


def _bucket(reference: Column) -> Column:
    return F.pmod(F.xxhash64(reference), F.lit(BUCKETS)).cast("int")


def store_index(references: DataFrame, path: str) -> None:
    write_new_table(references.withColumn("bucket", _bucket(F.col("reference"))), path, ["kind", "bucket"])


def find_documents(index: DataFrame, kind: str, reference: str) -> DataFrame:
    """The documents that name a reference, read from its own folder of the index."""
    wanted = F.lit(reference.strip().upper())
    return index.where((F.col("kind") == kind) & (F.col("bucket") == _bucket(wanted)) & (F.col("reference") == wanted)).drop("bucket")


def bill_reference_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the index over all clean uploads, and return its rows."""
    path = scratch_path(spark, "bill-references")
    columns = ["document_id", "booking_id", "container_id", "scan_result", "metadata", "ocr_text"]
    store_index(document_references(uploads(spark, data_dir, columns)), path)
    stored = spark.read.schema("reference string, document_id long, in_columns boolean, in_metadata boolean, in_text boolean, kind string, bucket int").parquet(path)
    return stored.select("kind", "reference", "document_id", "in_columns", "in_metadata", "in_text")


# --- reference SQL (DuckDB) over the landed tables, used to test the job above --------------

BILL_REFERENCE_INDEX_SQL = r"""
WITH docs AS (
  SELECT *, CASE WHEN json_valid(metadata) THEN metadata END AS meta FROM bol_uploads WHERE scan_result = 'CLEAN'
), found AS (
  SELECT 'BOOKING' AS kind, CAST(booking_id AS VARCHAR) AS reference, document_id, 'c' AS place FROM docs
  UNION ALL SELECT 'CONTAINER', upper(trim(container_id)), document_id, 'c' FROM docs
  UNION ALL SELECT 'BOOKING', upper(trim(meta->>'$.bookingNo')), document_id, 'm' FROM docs WHERE json_type(meta, '$.bookingNo') = 'VARCHAR'
  UNION ALL SELECT 'VESSEL', upper(trim(meta->>'$.vessel')), document_id, 'm' FROM docs WHERE json_type(meta, '$.vessel') = 'VARCHAR'
  UNION ALL SELECT 'CONTAINER', upper(trim(x->>'$')), document_id, 'm'
            FROM (SELECT document_id, unnest(CAST(meta->'$.containers' AS JSON[])) AS x FROM docs WHERE json_type(meta, '$.containers') = 'ARRAY')
            WHERE json_type(x) = 'VARCHAR'
  UNION ALL SELECT 'BOOKING', unnest(regexp_extract_all(ocr_text, '\bBooking\s+([0-9]+)\b', 1)), document_id, 't' FROM docs
  UNION ALL SELECT 'CONTAINER', unnest(regexp_extract_all(ocr_text, '\bContainer\s+([A-Z]{4}[0-9]{7})\b', 1)), document_id, 't' FROM docs
  UNION ALL SELECT 'VESSEL', unnest(regexp_extract_all(ocr_text, '\bVessel\s+(VSL[0-9]{5})\b', 1)), document_id, 't' FROM docs
)
SELECT kind, reference, document_id, bool_or(place = 'c') AS in_columns, bool_or(place = 'm') AS in_metadata, bool_or(place = 't') AS in_text
FROM found WHERE reference <> '' GROUP BY ALL
"""
