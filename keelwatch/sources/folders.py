"""Read upload directories as DataFrames that include every file, regardless of name or size.

Files are identified by relative path, so moving the directory does not change the result.
"""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from keelwatch import filesystem, scratch
from keelwatch.operators.relational import join_lookup
from keelwatch.schemas import INPUT_TABLES, LONG, STRING, build_schema
from keelwatch.sources.frames import create_small_df
from keelwatch.sources.identify import classify_uploads

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_UPLOAD_COLUMNS = INPUT_TABLES["export_files"].names
UPLOAD_KINDS = ("logs", "loose_log", "alerts", "services")


def _extract_partition_value(key: str) -> Column:
    """Extract the integer N from a ``key=N`` directory in the upload's path."""
    return F.regexp_extract("upload_name", f"(?:^|/){key}=([0-9]+)/", 1).try_cast(
        "long"
    )


@dataclass(frozen=True)
class UploadFolder:
    """A directory of uploads. ``kinds`` maps file name patterns (``*`` wildcards) to upload kinds.

    Arrival order comes from an enclosing ``export_id=N`` directory, falling back to modification
    time, with ties broken by file name.
    """

    spark: SparkSession
    path: str
    kinds: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if not set(self.kinds.values()) <= set(UPLOAD_KINDS):
            raise ValueError(f"The kind of an upload must be one of {UPLOAD_KINDS}.")

    def files(self) -> DataFrame:
        """Return one row per file. ``kind`` is set only for skipped files and gives the reason."""
        return self._named(self._scan(self.spark.read)).union(self.passed_over())

    def read(self) -> DataFrame:
        """Read and classify the files, returning the ``export_files`` schema."""
        return self.with_kinds(self._named(self._scan(self.spark.read))).union(
            self.passed_over()
        )

    def watch(self, **options: object) -> DataFrame:
        """Stream incoming files without classifying them, excluding those in ``passed_over``."""
        return self._named(self._scan(self.spark.readStream.options(**options)))

    def with_kinds(self, files_df: DataFrame) -> DataFrame:
        """Assign each file its configured kind, or else emit one row per kind detected in it.

        Only standalone logs are detected by file extension, since they are not containers.
        """
        name = F.col("upload_name")
        detected_kinds = F.array_intersect("contents", F.lit(list(UPLOAD_KINDS)))
        configured_kinds = [
            F.when(
                name.rlike(rf"(?s)\A{'.*'.join(map(re.escape, glob.split('*')))}\z"),
                kind,
            )
            for glob, kind in self.kinds.items()
        ]
        fallback_kind = (
            F.when(F.size(detected_kinds) > 0, None)
            .when(F.col("container") != "unreadable", "unrecognised")
            .when(name.rlike(r"(?i)[.]csv\z"), "loose_log")
            .otherwise("unreadable")
        )
        single_kind = F.coalesce(*configured_kinds, fallback_kind)
        kind = F.explode(
            F.when(single_kind.isNull(), detected_kinds).otherwise(F.array(single_kind))
        )
        classified_df = scratch.stage(
            classify_uploads(files_df, verify=False), "upload-kinds", self.spark
        )
        return (
            join_lookup(files_df, classified_df, ["file_id"])
            .withColumn("kind", kind)
            .select(*_UPLOAD_COLUMNS)
        )

    def passed_over(self) -> DataFrame:
        """Return the files skipped by Spark's reader, with empty payloads, so they can be reported.

        The directory is only walked if it contains more files than the reader returns.
        """
        skipped_files = []
        if (
            filesystem.count_files(self.spark, self.path)
            > self._scan(self.spark.read).count()
        ):
            for name, length, modified in filesystem.walk(self.spark, self.path):
                if re.search(r"(^|/)([.]|_[^/=]*(/|$))|[.]_COPYING_(/|$)", name):
                    skipped_files.append((name, modified, "hidden"))
                elif not 0 < length <= self._max_length():
                    skipped_files.append(
                        (name, modified, "oversized" if length else "unreadable")
                    )
        skipped_df = create_small_df(
            self.spark,
            skipped_files,
            build_schema(upload_name=STRING, modified=LONG, kind=STRING),
        )
        return self._numbered(skipped_df.withColumn("payload", F.lit(b"")))

    def as_settings_files(self) -> DataFrame:
        """Read the files as ``settings_files``, numbered by name, with fleets from ``fleet_id=N`` paths."""
        files_df = self.files()
        workbook_id = (
            F.row_number().over(Window.orderBy("upload_name")).alias("workbook_id")
        )
        workbook_ids_df = scratch.stage(
            files_df.select("file_id", workbook_id), "workbook-numbers"
        )
        files_df = files_df.withColumn(
            "fleet_id", F.zeroifnull(_extract_partition_value("fleet_id"))
        )
        return join_lookup(files_df, workbook_ids_df, ["file_id"]).to(
            INPUT_TABLES["settings_files"]
        )

    def _max_length(self) -> int:
        return int(self.spark.conf.get("spark.sql.sources.binaryFile.maxLength"))

    def _scan(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        files_df = (
            reader.format("binaryFile")
            .schema(_BINARY_FILE_SCHEMA)
            .load(self.path, recursiveFileLookup=True)
        )
        return files_df.filter(F.col("length") <= self._max_length())

    def _named(self, files_df: DataFrame) -> DataFrame:
        prefix = filesystem.qualify_path(self.spark, self.path)
        uploads_df = files_df.select(
            F.substr("path", F.lit(len(prefix) + 2)).alias("upload_name"),
            F.unix_millis("modificationTime").alias("modified"),
            F.lit(None).cast(STRING).alias("kind"),
            F.col("content").alias("payload"),
        )
        return self._numbered(uploads_df)

    @staticmethod
    def _numbered(files_df: DataFrame) -> DataFrame:
        export_id = F.coalesce(_extract_partition_value("export_id"), "modified")
        id_cols = {"file_id": F.xxhash64("upload_name"), "export_id": export_id}
        return files_df.withColumns(id_cols).select(*_UPLOAD_COLUMNS)
