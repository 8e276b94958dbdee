"""Parquet tables with atomic commits.

Overwriting a Parquet folder in place corrupts it if the job fails midway. Instead, each change is
written to a new folder and committed by publishing a JSON manifest that lists the live folders:

    <path>/<table>/write=<id>/part-*.parquet
    <path>/_commits/00000001.json

Files are never overwritten or deleted, so active readers keep a consistent snapshot. Concurrent
writers are not supported.
"""

import copy
import json
import logging
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from anchorline.sources import files
from anchorline.sources.tables import small_table

_log = logging.getLogger(__name__)


class TableStore:
    """The tables under `path`, as of the latest commit loaded or written by this instance."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        file_names = files.list_names(spark, f"{self.path}/_commits")
        commits = [name for name in file_names if name.endswith(".json")]
        self._state = {"version": 0, "notes": {}, "tables": {}}
        if commits:
            self._state = json.loads(
                files.read_text(spark, f"{self.path}/_commits/{commits[-1]}")
            )

    @property
    def version(self) -> int:
        """The current version, equal to the number of commits."""
        return self._state["version"]

    @property
    def notes(self) -> dict:
        """Commit metadata: progress markers and job settings committed with the data."""
        return self._state["notes"]

    def __contains__(self, name: str) -> bool:
        return name in self._state["tables"]

    def read(self, name: str) -> DataFrame:
        if name not in self:
            raise FileNotFoundError(
                f"No table {name!r} has been committed under {self.path}"
            )
        metadata = self._state["tables"][name]
        return _read(
            self, name, StructType.fromJson(metadata["schema"]), metadata["folders"]
        )

    def live_folders(self, name: str) -> list[str]:
        """Return a table's current folders. Others can be expired once no reader needs them."""
        return [
            f"{self.path}/{name}/{part}"
            for part in self._state["tables"][name]["folders"]
        ]

    @contextmanager
    def commit(self, **notes) -> Iterator["Changes"]:
        """Stage changes and commit them with `notes` if the block exits without an exception."""
        changes = Changes(self, copy.deepcopy(self._state["tables"]))
        yield changes
        state = {
            "version": self.version + 1,
            "notes": self.notes | notes,
            "tables": changes.tables,
        }
        commit_file = f"{self.path}/_commits/{state['version']:08d}.json"
        files.publish_text(self.spark, commit_file, json.dumps(state))
        self._state = state
        _log.info(
            "Committed version %d of %s with notes %s", self.version, self.path, notes
        )


class Changes:
    """Staged writes for one commit. Each write returns its rows, read back from storage."""

    def __init__(self, store: TableStore, tables: dict):
        self._store = store
        self.tables = tables

    def append(self, name: str, df: DataFrame) -> DataFrame:
        return self._record(name, df, self._live(name), [self._write(name, df)])

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        return self._record(name, df, [], [self._write(name, df)])

    def drop(self, name: str) -> None:
        self.tables.pop(name, None)

    def _live(self, name: str) -> list[str]:
        return self.tables[name]["folders"] if name in self.tables else []

    def _write(self, name: str, df: DataFrame) -> str:
        folder = f"write=v{self._store.version + 1}-{uuid4().hex[:12]}"
        df.write.parquet(f"{self._store.path}/{name}/{folder}")
        return folder

    def _record(
        self, name: str, df: DataFrame, retained: list[str], added: list[str]
    ) -> DataFrame:
        if retained:
            stored_schema = StructType.fromJson(
                self.tables[name]["schema"]
            ).simpleString()
            if stored_schema != df.schema.simpleString():
                raise ValueError(
                    f"Table {name!r} is {stored_schema}, not {df.schema.simpleString()}"
                )
        self.tables[name] = {
            "schema": df.schema.jsonValue(),
            "folders": retained + added,
        }
        return _read(self._store, name, df.schema, added)


def _read(
    store: TableStore, name: str, schema: StructType, folders: list[str]
) -> DataFrame:
    if not folders:
        return small_table(store.spark, [], schema)
    paths = [f"{store.path}/{name}/{folder}" for folder in folders]
    return store.spark.read.schema(schema).parquet(*paths)
