"""Queries that read, classify and audit uploaded archives and workbooks."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelwatch import scratch
from keelwatch.sinks.destination import Destination
from keelwatch.sources import archives, settings, workbooks
from keelwatch.sources.audit import audit_uploads
from keelwatch.sources.identify import classify_uploads
from keelwatch.sources.tables import FleetTables
from keelwatch.sources.uploads import build_quarantine_entries, describe_problem


def _write_quarantine(
    name: str, unreadable: DataFrame, uploads: DataFrame, output: str | None
) -> None:
    with Destination(uploads.sparkSession, output).publishing() as draft:
        draft.write_table(name, build_quarantine_entries(unreadable, uploads))


def scan_log_archives(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Read the raw lines of all uploaded logs, each with the headers of its source file.

    ``file_seq`` is the log's position among all members of its archive. Cells are untrimmed, and
    null if empty. An archive that cannot be read completely yields no rows and is quarantined.
    """
    uploads = FleetTables(spark, folder)["export_files"]
    logs, unreadable = archives.read_logs(uploads)
    _write_quarantine("unreadable_logs", unreadable, uploads, output)
    return logs.to_rows()


def scan_alert_workbooks(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Read the rows of every unit sheet with alerts reported in its workbook's summary.

    Columns are matched by header. Timestamps keep millisecond precision, and numeric codes are
    converted to digit strings. An unreadable workbook yields no rows and is quarantined.
    """
    uploads = FleetTables(spark, folder)["export_files"]
    rows, _, unreadable = workbooks.read_alert_workbooks(uploads)
    _write_quarantine("unreadable_workbooks", unreadable, uploads, output)
    return rows


def scan_service_workbooks(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Read the records in the uploaded service workbooks into a typed DataFrame.

    Blank rows are skipped, and text in a numeric or date column becomes null.
    """
    uploads = FleetTables(spark, folder)["export_files"]
    rows, unreadable = workbooks.read_service_workbooks(uploads)
    _write_quarantine("unreadable_service_workbooks", unreadable, uploads, output)
    return rows.drop("export_id", "sheet")


def scan_settings_workbooks(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Read the registry, rename rules, invalid values and plans from all fleet settings workbooks.

    Old versions and duplicates are included. Blank and comment-only rows are dropped. A file
    that is not a readable workbook yields no rows and is quarantined.
    """
    rows, unreadable = settings.read_settings(
        FleetTables(spark, folder)["settings_files"]
    )
    with Destination(spark, output).publishing() as draft:
        draft.write_table("unreadable_settings", unreadable)
    return settings.drop_empty_settings(rows)


def identify_uploads(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Detect each export and settings file's format and contents from its payload, not its name.

    Files that are corrupt or have no usable content are listed in ``unusable_uploads`` with a reason.
    """
    classifications = []
    for origin, files in FleetTables(spark, folder).inboxes().items():
        classified_files = files.select("file_id", "upload_name", "kind").join(
            classify_uploads(files), "file_id"
        )
        classifications.append(
            classified_files.withColumns(
                {"origin": F.lit(origin), "problem": describe_problem()}
            )
        )
    classifications = scratch.stage(
        reduce(DataFrame.union, classifications).drop("kind"), "verdicts"
    )
    classifications = classifications.withColumnRenamed("file_id", "upload_id")
    with Destination(spark, output).publishing() as draft:
        draft.write_table(
            "unusable_uploads", classifications.filter("problem IS NOT NULL")
        )
    return classifications.select("origin", "upload_id", "container", "contents")


def upload_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Audit uploads for corrupt or duplicate files before a run.

    ``n_parts`` is the number of logs or sheets in a readable file. ``copy_of`` identifies the first
    upload with identical bytes, and is null for that first upload.
    """
    return audit_uploads(FleetTables(spark, folder)["export_files"])
