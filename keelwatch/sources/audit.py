"""Audit uploads before a run."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelwatch import scratch
from keelwatch.operators.relational import join_lookup
from keelwatch.schemas import INT, build_schema
from keelwatch.sources import unpack
from keelwatch.sources.uploads import filter_by_kind, unpack_uploads
from keelwatch.sources.workbooks import SERVICE_SHEET, SUMMARY_SHEET


def audit_uploads(uploads_df: DataFrame) -> DataFrame:
    """Report each archive or workbook's size, readability, part count and any file it duplicates.

    Duplicates are detected by SHA-256 digest to avoid comparing or grouping the payloads.
    """
    containers_df = uploads_df.filter(F.col("kind") != "loose_log")
    # A workbook from an upload directory can have two kinds and is audited once for each.
    containers_df = containers_df.withColumn("export_id", F.xxhash64("kind"))
    required_sheet = (
        F.when(F.col("kind") == "alerts", SUMMARY_SHEET)
        .when(F.col("kind") == "services", SERVICE_SHEET)
        .alias("needed_sheet")
    )
    part_counts_df = unpack_uploads(
        filter_by_kind(containers_df, "logs", "alerts", "services"),
        unpack.part_count,
        build_schema(n_parts=INT),
        required_sheet,
    )
    digests_df = containers_df.select(
        "file_id",
        "export_id",
        "kind",
        F.length("payload").cast("long").alias("n_bytes"),
        F.sha2("payload", 256).alias("digest"),
    )
    digests_df = scratch.stage(digests_df, "digests")
    originals_df = digests_df.groupBy("digest").agg(F.min("file_id").alias("original"))
    return (
        join_lookup(digests_df, originals_df, ["digest"], salt_by="file_id")
        .join(part_counts_df, ["file_id", "export_id"])
        .select(
            "file_id",
            "kind",
            "n_bytes",
            F.col("problem").isNull().alias("readable"),
            "n_parts",
            F.nullif("original", "file_id").alias("copy_of"),
        )
    )
