"""Versioned storage for a set of tables, in immutable Parquet directories.

Each version is an edition, whose directory contains only the changes. An edition is committed by
publishing a small manifest that lists each table's directories, so readers see changes
atomically::

    <root>/published/00000002.json
    <root>/00000001-77ab.../cities.parquet, listings.parquet, ...
    <root>/00000002-5f1c.../listings.parquet, listings.keys.parquet     a patch

Superseded and orphaned directories are left for an administrator to expire. If two writers commit
concurrently, the second fails, provided that the file system rejects a rename onto an existing
file as HDFS does. On other file systems, run one writer at a time.
"""

import json
import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from mansard.operators.patch import Patch
from mansard.session import create_local_df
from mansard.sources.files import Location
from mansard.sources.tables import get_table_path, write_table

# Compact a patch into its table once its key count exceeds this fraction of the table's row count.
MAX_PATCH_FRACTION = 0.1


class ConcurrentWriteError(RuntimeError):
    """Another job published first, so this job's result is based on a stale edition."""


@dataclass(frozen=True)
class Edition:
    """One version of the tables. Edition 0 is the initial empty state and has no directory.

    ``progress`` holds the last batch of each stream included in this edition. A table is the union
    of its ``folders``, with a patch applied if ``patches`` lists a directory and key column for
    it. A patch does not affect rows appended in later editions.
    """

    number: int = 0
    path: str | None = None
    progress: Mapping[str, int] = field(default_factory=dict)
    folders: dict[str, list[str]] = field(default_factory=dict)
    patches: dict[str, list[str]] = field(default_factory=dict)

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]


class EditionManager:
    """Reads editions and writes drafts of new ones. A draft inherits all tables from its base."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._root = root

    def latest(self) -> Edition:
        manifest_names = Location(self._spark, f"{self._root}/published").children()
        stems = (name.removesuffix(".json") for name in manifest_names)
        number = max(map(int, filter(str.isdecimal, stems)), default=0)
        if number == 0:
            return Edition()
        manifest = json.loads(self._marker(number).read_text())
        return Edition(**manifest | {"path": f"{self._root}/{manifest['path']}"})

    def read(self, edition: Edition, table: str, schema: str) -> DataFrame:
        """Read a table as of ``edition``. Return an empty DataFrame if it was never written."""
        df = self._scan(table, schema, *edition.folders.get(table, ()))
        return (
            self._patch(edition, table, df).apply(df)
            if table in edition.patches
            else df
        )

    def draft(
        self, base: Edition, progress: Mapping[str, int] | None = None
    ) -> Edition:
        """Create a draft of the edition after ``base``. Each table may be written at most once."""
        number = base.number + 1
        path = f"{self._root}/{number:08d}-{uuid.uuid4().hex}"
        progress = {**base.progress, **(progress or {})}
        return Edition(number, path, progress, dict(base.folders), dict(base.patches))

    def replace(self, draft: Edition, table: str, rows: DataFrame) -> None:
        write_table(rows, draft.path, table)
        draft.folders[table] = [draft.name]
        draft.patches.pop(table, None)

    def append(self, draft: Edition, table: str, rows: DataFrame) -> None:
        """Append rows, if any. They stay visible even if the table's patch contains their keys."""
        if not rows.isEmpty():
            write_table(rows, draft.path, table)
            draft.folders[table] = [*draft.folders.get(table, ()), draft.name]

    def amend(self, draft: Edition, table: str, patch: Patch) -> None:
        """Apply a patch, unless it is empty. All patches to a table must use the same key column.

        The patch is merged with the table's existing patch, so readers never apply more than
        one.
        """
        if patch.keys.isEmpty():
            return
        base_df = self._scan(
            table, patch.rows.schema.toDDL(), *draft.folders.get(table, ())
        )
        if table in draft.patches:
            patch = self._patch(draft, table, base_df).then(patch)
        if patch.keys.count() > MAX_PATCH_FRACTION * base_df.count():
            self.replace(draft, table, patch.apply(base_df))
        else:
            write_table(patch.rows, draft.path, table)
            write_table(patch.keys, draft.path, f"{table}.keys")
            draft.patches[table] = [draft.name, *patch.keys.columns]

    def publish(self, draft: Edition) -> None:
        """Commit a draft as the latest edition. Fail if another was published since its base."""
        manifest_file = Location(self._spark, f"{draft.path}/_marker.json")
        manifest_file.create_text(json.dumps(vars(draft) | {"path": draft.name}))
        Location(self._spark, f"{self._root}/published").make_folder()
        if not manifest_file.rename_to(self._marker(draft.number)):
            raise ConcurrentWriteError(
                f"edition {draft.number} of {self._root} already exists"
            )

    def _scan(self, table: str, schema: str, *folders: str) -> DataFrame:
        if not folders:
            return create_local_df(self._spark, [], schema)
        paths = (get_table_path(f"{self._root}/{folder}", table) for folder in folders)
        # Restore the column order, since Spark moves partition columns to the end.
        return self._spark.read.schema(schema).parquet(*paths)[
            StructType.fromDDL(schema).names
        ]

    def _patch(self, edition: Edition, table: str, rows: DataFrame) -> Patch:
        patch_folder, key = edition.patches[table]
        keys_df = self._scan(
            f"{table}.keys", rows.select(key).schema.toDDL(), patch_folder
        )
        scan = partial(self._scan, table, rows.schema.toDDL())
        appended_df = scan(
            *(name for name in edition.folders.get(table, ()) if name > patch_folder)
        )
        return Patch(
            keys_df,
            scan(patch_folder).unionByName(appended_df.join(keys_df, key, "left_semi")),
        )

    def _marker(self, number: int) -> Location:
        return Location(self._spark, f"{self._root}/published/{number:08d}.json")
