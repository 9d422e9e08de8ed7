"""Load input tables from a fleet's input folder."""

from collections.abc import Mapping
from contextvars import Context

from pyspark.sql import DataFrame, SparkSession

from keelwatch import filesystem
from keelwatch.schemas import INPUT_TABLES
from keelwatch.sources.folders import UploadFolder
from keelwatch.sources.frames import create_empty_df, create_small_df
from keelwatch.sources.headers import default_header_aliases
from keelwatch.sources.settings import SETTINGS_SHEETS, read_settings_table
from keelwatch.sources.stored import read_stored_csv

_STORED_TABLES = ("engine_history", "stored_alerts")


class FleetTables:
    """A fleet's input tables, looked up by name and read with their declared schemas.

    A table resolves to the DataFrame passed under its name, or else ``<folder>/<name>.parquet``.
    If neither exists, these fallbacks apply:

    * ``export_files`` is read from ``<folder>/uploads``. Each file's kind is inferred from its
      content unless its name matches a pattern in ``upload_kinds``.
    * ``settings_files`` and the settings tables come from the workbooks in ``<folder>/settings``.
    * ``header_aliases`` uses the built-in defaults.
    * ``engine_history`` and ``stored_alerts`` come from ``<folder>/<name>.csv``, or are empty.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        upload_kinds: Mapping[str, str] | None = None,
        **overrides: DataFrame,
    ) -> None:
        if not filesystem.exists(spark, folder):
            raise FileNotFoundError(f"There is no input folder {folder}.")
        self.spark = spark
        self.folder = folder.rstrip("/")
        self._upload_kinds = upload_kinds or {}
        self._tables = {
            name: df.to(INPUT_TABLES[name]) for name, df in overrides.items()
        }

    def __getitem__(self, name: str) -> DataFrame:
        """Return a table. Its files are listed only once, so every use sees the same snapshot."""
        if name not in self._tables:
            # The table is memoized, so any data it stages must outlive the caller's scratch scope.
            self._tables[name] = Context().run(self._read, name)
        return self._tables[name]

    def replacing(self, **overrides: DataFrame) -> "FleetTables":
        """Return a copy with the given tables overridden."""
        return FleetTables(
            self.spark, self.folder, self._upload_kinds, **self._tables | overrides
        )

    def as_of_now(self, name: str) -> DataFrame:
        """Read a table with a fresh file listing."""
        return self._read(name)

    def upload_folder(self) -> UploadFolder | None:
        """Return the uploads folder, or None if it is missing or ``export_files.parquet`` exists."""
        if self._has("export_files.parquet") or not self._has("uploads"):
            return None
        return UploadFolder(self.spark, f"{self.folder}/uploads", self._upload_kinds)

    def inboxes(self) -> dict[str, DataFrame]:
        """Return the available ``exports`` and ``settings`` files as uploads, one row per file."""
        files_by_inbox = {}
        if uploads := self.upload_folder():
            files_by_inbox["exports"] = uploads.files()
        elif self._has("export_files.parquet"):
            files_by_inbox["exports"] = self["export_files"]
        if (
            self._has("settings_files.parquet")
            or self._has("settings")
            or not files_by_inbox
        ):
            metadata_exprs = (
                "workbook_id AS file_id",
                "fleet_id AS export_id",
                "string(NULL) AS kind",
            )
            files_by_inbox["settings"] = self["settings_files"].selectExpr(
                *metadata_exprs, "upload_name", "payload"
            )
        return files_by_inbox

    def require(self, *names: str) -> None:
        """Resolve the given tables eagerly, so that a job fails fast if one is missing."""
        self._tables |= {name: self[name] for name in names}

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table as a stream of its existing and newly arriving files."""
        options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
        # By default, Spark skips files that are a week or more older than the latest it has seen.
        options["maxFileAge"] = "36500d"
        if self._has(f"{name}.parquet"):
            reader = self.spark.readStream.schema(INPUT_TABLES[name]).options(**options)
            # A glob pattern allows the path to be either a single file or a folder.
            return reader.parquet(f"{self.folder}/{{{name}.parquet}}")
        if name == "export_files" and (uploads := self.upload_folder()):
            return uploads.watch(**options)
        raise self._missing(name)

    def _read(self, name: str) -> DataFrame:
        schema = INPUT_TABLES[name]
        if self._has(f"{name}.parquet"):
            return self.spark.read.schema(schema).parquet(
                f"{self.folder}/{name}.parquet"
            )
        if name == "export_files" and (uploads := self.upload_folder()):
            return uploads.read()
        if name in ("settings_files", *SETTINGS_SHEETS) and self._has("settings"):
            files = UploadFolder(
                self.spark, f"{self.folder}/settings"
            ).as_settings_files()
            return (
                files if name == "settings_files" else read_settings_table(files, name)
            )
        if name == "header_aliases":
            return create_small_df(self.spark, default_header_aliases(), schema)
        if name in _STORED_TABLES and self._has(f"{name}.csv"):
            return read_stored_csv(self.spark, f"{self.folder}/{name}.csv", schema)
        if name in _STORED_TABLES:
            return create_empty_df(self.spark, schema)
        raise self._missing(name)

    def _has(self, relative_path: str) -> bool:
        return filesystem.exists(self.spark, f"{self.folder}/{relative_path}")

    def _missing(self, name: str) -> FileNotFoundError:
        return FileNotFoundError(f"The input {name} is missing from {self.folder}.")
