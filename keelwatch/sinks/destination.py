"""The output directory that jobs publish to, versioned as a sequence of releases.

Each run writes its Parquet tables and CSV exports to its own directory, then commits by writing a
small manifest with the location of every output. Readers use the latest manifest, so publishing is
atomic and a run that fails before committing has no visible effect. Replacing an output therefore
never overwrites or deletes a file. Tools that need a stable path can find each CSV export under
``current``.
"""

import json
import posixpath
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from itertools import accumulate
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from keelwatch import filesystem, scratch
from keelwatch.sinks import csv_export
from keelwatch.sources.frames import create_empty_df

_DEFAULT_PARTITION = "all"
# Once a partition spans this many directories, the next write to its table compacts the small ones.
_CROWDED = 32


@dataclass
class Manifest:
    """The directories of each table's partitions, and the directory and schema of each export.

    Paths are relative to the destination root. ``notes`` holds metadata for a job's next run.
    """

    number: int = 0
    tables: dict[str, dict[str, list[str]]] = field(default_factory=dict)
    exports: dict[str, dict[str, Any]] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)

    def folders(self) -> Iterator[str]:
        """Yield every directory referenced by a table or export."""
        for partitions in self.tables.values():
            for paths in partitions.values():
                yield from paths
        for export in self.exports.values():
            yield export["folder"]


class Release:
    """A snapshot of a destination's outputs as of one run."""

    def __init__(self, spark: SparkSession, root: str, manifest: Manifest) -> None:
        self.spark = spark
        self.root = root
        self.manifest = manifest

    def table_folders(
        self, name: str, partitions: Sequence[str] | None = None
    ) -> list[str]:
        """Return a table's directories, optionally limited to the given partitions."""
        paths_by_partition = self.manifest.tables.get(name, {})
        selected = paths_by_partition if partitions is None else partitions
        return [
            f"{self.root}/{path}"
            for part in selected
            for path in paths_by_partition.get(part, [])
        ]

    def table(
        self,
        name: str,
        schema: StructType | None = None,
        partitions: Sequence[str] | None = None,
    ) -> DataFrame:
        """Read a Parquet table or selected partitions. With a schema, a missing table reads as empty."""
        paths = self.table_folders(name, partitions)
        if not paths and schema is None:
            raise FileNotFoundError(f"There is no table {name} in {self.root}.")
        if not paths:
            return create_empty_df(self.spark, schema)
        return self.spark.read.load(paths, "parquet", schema)

    def is_partitioned(self, name: str) -> bool:
        """Return whether the table exists and is partitioned."""
        return _DEFAULT_PARTITION not in self.manifest.tables.get(
            name, [_DEFAULT_PARTITION]
        )

    def renewed_exports(self) -> list[str]:
        """Return the names of the CSV exports written by this release's run."""
        run_prefix = f"run-{self.manifest.number:08d}-"
        return [
            name
            for name, export in self.manifest.exports.items()
            if export["folder"].startswith(run_prefix)
        ]

    def export_folder(self, name: str) -> str | None:
        """Return the directory of a CSV export, or None if there is no such export."""
        export = self.manifest.exports.get(name)
        return export and f"{self.root}/{export['folder']}"

    def export(self, name: str, path: str | None = None) -> DataFrame:
        """Read a CSV export with its recorded schema, from ``path`` or its own directory."""
        schema = StructType.fromDDL(self.manifest.exports[name]["schema"])
        return csv_export.read_csv(self.spark, path or self.export_folder(name), schema)

    def create_views(self, database: str) -> None:
        """Create or replace a view over each table, for reporting tools that need stable names."""
        for name, partitions in self.manifest.tables.items():
            if joined_paths := ",".join(
                path for paths in partitions.values() for path in paths
            ):
                path_glob = f"{self.root}/{{{joined_paths}}}".replace("`", "``")
                query = f"SELECT * FROM parquet.`{path_glob}`"
                self.spark.sql(f"CREATE OR REPLACE VIEW {database}.{name} AS {query}")


class Draft(Release):
    """An uncommitted release that can read its own writes. Each output may be written only once."""

    def __init__(self, spark: SparkSession, root: str, manifest: Manifest) -> None:
        super().__init__(spark, root, manifest)
        self.folder = f"run-{manifest.number:08d}-{uuid4().hex[:8]}"

    def discard(self, *names: str) -> None:
        """Remove the named tables and exports from the manifest."""
        for name in names:
            self.manifest.tables.pop(name, None)
            self.manifest.exports.pop(name, None)

    def write_table(self, name: str, df: DataFrame) -> DataFrame:
        """Replace a table and return a DataFrame over the written files."""
        self.manifest.tables.pop(name, None)
        self.append_table(name, df)
        return self.table(name, df.schema)

    def append_table(self, name: str, df: DataFrame) -> None:
        """Append rows to an unpartitioned table."""
        if (compaction_df := self.take_small_additions(name, df.schema)) is not None:
            df = compaction_df.union(df)
        path = f"{self.folder}/tables/{name}"
        df.write.parquet(f"{self.root}/{path}", compression=scratch.COMPRESSION)
        self.manifest.tables.setdefault(name, {}).setdefault(
            _DEFAULT_PARTITION, []
        ).append(path)

    def take_small_additions(self, name: str, schema: StructType) -> DataFrame | None:
        """Remove recent appends from fragmented partitions and return their rows for compaction.

        Older directories are included only while each is no larger than the newer ones combined,
        which avoids rewriting the bulk of a partition.
        """
        paths_to_compact = []
        for paths in self.manifest.tables.get(name, {}).values():
            if len(paths) >= _CROWDED:
                sizes = [
                    filesystem.get_total_bytes(self.spark, f"{self.root}/{path}")
                    for path in paths
                ]
                start = len(paths) - _CROWDED // 2
                while start and sizes[start - 1] <= sum(sizes[start:]):
                    start -= 1
                paths_to_compact += [f"{self.root}/{path}" for path in paths[start:]]
                del paths[start:]
        return (
            self.spark.read.load(paths_to_compact, "parquet", schema)
            if paths_to_compact
            else None
        )

    def drop_partitions(self, name: str, partitions: Sequence[str]) -> None:
        """Remove the given partitions of a table from the manifest."""
        for part in partitions:
            self.manifest.tables[name].pop(part, None)

    def write_partitions(self, name: str, df: DataFrame) -> None:
        """Append rows to the partitions named in their ``part`` column."""
        path = f"{self.folder}/tables/{name}"
        writer = df.write.partitionBy("part")
        writer.parquet(f"{self.root}/{path}", compression=scratch.COMPRESSION)
        paths_by_partition = self.manifest.tables.setdefault(name, {})
        for child in filesystem.list_names(self.spark, f"{self.root}/{path}"):
            if child.startswith("part="):
                paths_by_partition.setdefault(child.removeprefix("part="), []).append(
                    f"{path}/{child}"
                )

    def write_export(self, name: str, df: DataFrame, *partition_cols: str) -> None:
        """Replace a CSV export, optionally partitioned by ``partition_cols``."""
        path = f"{self.folder}/csv/{name}"
        csv_export.write_csv(df, f"{self.root}/{path}", *partition_cols)
        self.manifest.exports[name] = {"folder": path, "schema": df.schema.toDDL()}


def _with_parents(paths: Iterable[str]) -> set[str]:
    """Return the given relative paths and all their ancestor directories."""
    return {
        prefix
        for path in paths
        for prefix in accumulate(path.split("/"), posixpath.join)
    }


class Destination:
    """A directory of releases that supports a single writer and concurrent readers.

    If ``root`` is omitted, it uses a scratch directory that lasts until the process exits.
    """

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = filesystem.qualify_path(
            spark, root or scratch.new_folder(spark, "outputs")
        )
        # Directories created by this instance. Random names ensure no other writer shares them.
        self._made: set[str] = set()

    def fixed_path(self, name: str) -> str:
        """Return the stable path to a complete version of a CSV export, normally the latest."""
        return f"{self.root}/current/{name}"

    def current(self) -> Release:
        """Return the latest release, or an empty one if nothing has been published."""
        return self._open(
            filesystem.find_last_match(self.spark, f"{self.root}/releases/*.json")
        )

    def release(self, number: int) -> Release:
        """Return a release by number. Release 0 is the initial empty release."""
        return self._open(self._manifest_path(number) if number else None)

    @contextmanager
    def publishing(self) -> Iterator[Draft]:
        """Yield a draft of the next release and commit it if the block succeeds.

        Outputs that are neither written nor discarded carry over. Staged data is removed on exit.
        """
        manifest = self.current().manifest
        manifest.number += 1
        draft = Draft(self.spark, self.root, manifest)
        previous_exports = list(manifest.exports)
        self._made.add(draft.folder)
        with scratch.scope(self.spark):
            yield draft
        self._made |= _with_parents(
            path for path in manifest.folders() if path.startswith(draft.folder)
        )
        manifest_json = json.dumps(asdict(manifest), indent=1, sort_keys=True)
        filesystem.create(
            self.spark, self._manifest_path(manifest.number), manifest_json.encode()
        )
        self._point_at(manifest, previous_exports)

    def prune(self) -> None:
        """Delete directories created by this instance that the current release does not reference.

        Directories written by other processes are never deleted, only listed by ``unused_folders``.
        """
        manifest = self.current().manifest
        # A crash just after a commit may have left a stable path pointing to the previous release.
        self._point_at(manifest)
        referenced = _with_parents(manifest.folders())
        for path in sorted(self._made - referenced):
            fs, hadoop_path = filesystem.resolve(self.spark, f"{self.root}/{path}")
            fs.delete(hadoop_path, True)
        self._made &= referenced

    def unused_folders(self) -> list[str]:
        """List directories from earlier runs that hold no current output and can be cleaned up."""
        manifest = self.current().manifest
        referenced = set(manifest.folders())
        parents = _with_parents(referenced) - referenced

        def find_unreferenced(path: str) -> Iterator[str]:
            if path in parents:
                for name in sorted(
                    filesystem.list_names(self.spark, f"{self.root}/{path}")
                ):
                    yield from (
                        ()
                        if name == "_SUCCESS"
                        else find_unreferenced(f"{path}/{name}")
                    )
            elif path not in referenced:
                yield f"{self.root}/{path}"

        names = sorted(filesystem.list_names(self.spark, self.root))
        run_dirs = [
            name for name in names if "run-" < name < f"run-{manifest.number + 1:08d}"
        ]
        return [path for run_dir in run_dirs for path in find_unreferenced(run_dir)]

    def _point_at(
        self, manifest: Manifest, previous_exports: Sequence[str] = ()
    ) -> None:
        for name in {*previous_exports, *manifest.exports}:
            target = manifest.exports.get(name, {}).get("folder", "discarded")
            filesystem.update_pointer(self.spark, self.fixed_path(name), f"../{target}")

    def _manifest_path(self, number: int) -> str:
        return f"{self.root}/releases/{number:08d}.json"

    def _open(self, path: str | None) -> Release:
        fields = json.loads(filesystem.read_text(self.spark, path)) if path else {}
        return Release(self.spark, self.root, Manifest(**fields))
