"""An output directory whose Parquet tables are published atomically.

Every write goes to its own directory, and nothing is overwritten or deleted. Publishing a release
adds one small numbered manifest that lists each table's directories::

    _releases/000000002.json
    patients/write=<id>/part-....parquet
    visits/write=<id>/period=2024/part-....parquet

A failed job leaves directories that no manifest references, so readers keep seeing the last
published tables and a rerun cannot duplicate rows. A store supports one writer at a time.

A stream writes its changes to a separate table, named by ``pending_table_name``. Every read applies
them to the base table (merge-on-read), so results are the same before and after they are merged.
"""

import json
import logging
import uuid
from collections import defaultdict
from collections.abc import Collection, Iterable
from dataclasses import asdict, dataclass, replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tableshift.operators.changes import apply_changes
from tableshift.operators.frames import union_all
from tableshift.sources.files import Folder
from tableshift.sources.scratch import new_scratch_path
from tableshift.sources.spec import Field

_RELEASES_DIR = "_releases"

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TableFiles:
    """A table's schema and data directories, which are relative to the store unless adopted.

    ``periods`` describes the table's partition ranges, and ``order`` lists the columns by which its
    rows are globally sorted across files.
    """

    columns: dict[str, str]
    folders: list[str]
    partition_by: str | None = None
    periods: str | None = None
    order: list[str] | None = None

    def __add__(self, other: "TableFiles") -> "TableFiles":
        if (self.columns, self.partition_by) != (other.columns, other.partition_by):
            raise ValueError(f"cannot append {other.columns} to {self.columns}")
        return replace(other, folders=self.folders + other.folders, order=None)

    def only(self, partitions: Collection[str]) -> "TableFiles":
        """Return a copy restricted to the given partition values."""
        selected = [
            folder for folder in self.folders if folder.rpartition("=")[2] in partitions
        ]
        return replace(self, folders=selected)

    def without(self, partitions: Collection[str]) -> "TableFiles":
        """Return a copy that excludes the given partition values."""
        excluded = set(self.only(partitions).folders)
        return replace(
            self, folders=[folder for folder in self.folders if folder not in excluded]
        )

    def hiding(self, *names: str) -> "TableFiles":
        """Return a copy without the given columns, which may include the partition column."""
        columns = {
            name: dtype for name, dtype in self.columns.items() if name not in names
        }
        if self.partition_by in columns:
            return replace(self, columns=columns)
        return TableFiles(columns, self.folders)


class Store:
    """The tables of one release (the latest by default), plus any unpublished changes.

    ``notes`` holds job metadata, such as the schema version or the last applied batch, and is
    published atomically with the tables it describes. ``base`` is the directory that contains the
    database's remaining tables, or None if the store holds a complete database.
    """

    def __init__(self, spark: SparkSession, root: str, release: int | None = None):
        self.spark = spark
        self.root = Folder(spark, root)
        if release is None:
            latest = self.root.last_name(f"{_RELEASES_DIR}/*.json")
            release = int(latest.removesuffix(".json")) if latest else 0
        self.release = release
        self.tables: dict[str, TableFiles] = {}
        self.notes: dict[str, Any] = {}
        self.base: str | None = None
        if release:
            manifest = json.loads(self.root.read_text(_release_path(release)))
            self.tables = {
                name: TableFiles(**files) for name, files in manifest["tables"].items()
            }
            self.notes = manifest["notes"]
            self.base = manifest["base"]

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def read(self, name: str) -> DataFrame:
        """Read a snapshot of the table, including pending changes. Later writes don't affect it."""
        df = self.load(self.tables[name])
        pending_dfs = self.read_existing(pending_table_name(name))
        return apply_changes(df, *pending_dfs) if pending_dfs else df

    def read_existing(self, *names: str) -> list[DataFrame]:
        """Read the given tables, skipping any that have not been written to."""
        return [
            self.read(name)
            for name in names
            if name in self and self.tables[name].folders
        ]

    def size(self, name: str) -> int:
        """Return the table's size on storage, in bytes."""
        return sum(self.root.size(folder) for folder in self.tables[name].folders)

    def write(
        self,
        name: str,
        df: DataFrame,
        *,
        append: bool = False,
        remarks: Collection[str] = (),
    ) -> DataFrame:
        """Overwrite or append to the table, and return the written rows read back from storage.

        ``remarks`` are audit columns that record what the job did to each row. They are written and
        returned with the rows, which avoids a join, but are excluded from the table's schema.
        """
        files = self.save(name, df)
        self.put(name, files.hiding(*remarks), append=append)
        return self.load(files)

    def declare(self, name: str, fields: Iterable[Field]) -> None:
        """Create an empty table if it does not already exist."""
        self.tables.setdefault(
            name, TableFiles({field.name: field.type for field in fields}, [])
        )

    def save(
        self,
        name: str,
        df: DataFrame,
        partition_by: str | None = None,
        rows_per_file: int = 0,
    ) -> TableFiles:
        """Write the DataFrame to a new directory without registering it with any table."""
        folder = f"{name}/write=w{uuid.uuid4().hex}"
        options = {"maxRecordsPerFile": rows_per_file} if rows_per_file else {}
        df.write.options(**options).parquet(
            self.root / folder, partitionBy=partition_by
        )
        if partition_by is None:
            return TableFiles(dict(df.dtypes), [folder])
        subdirs = self.root.names(f"{folder}/{partition_by}=*")
        return TableFiles(
            dict(df.dtypes), [f"{folder}/{subdir}" for subdir in subdirs], partition_by
        )

    def put(self, name: str, files: TableFiles, *, append: bool = False) -> None:
        """Register saved files as the table's contents, or append them to it."""
        if append and pending_table_name(name) in self:
            raise ValueError(
                f"{name} in {self.root.uri} is kept by a stream; write elsewhere"
            )
        self.tables.pop(pending_table_name(name), None)
        self.tables[name] = (
            self.tables[name] + files if append and name in self else files
        )

    def adopt(self, source: "Store", *names: str) -> None:
        """Shallow-clone the given tables from another store, skipping any that it lacks."""
        for name in filter(source.__contains__, names):
            folders = [source.root / folder for folder in source.tables[name].folders]
            self.put(name, replace(source.tables[name], folders=folders))

    def load(self, files: TableFiles) -> DataFrame:
        """Read saved files into a DataFrame."""
        if not files.folders:
            nulls = [
                f"CAST(NULL AS {dtype}) AS `{name}`"
                for name, dtype in files.columns.items()
            ]
            return self.spark.range(0).selectExpr(*nulls)
        ddl = ", ".join(f"`{name}` {dtype}" for name, dtype in files.columns.items())
        reader = self.spark.read.schema(ddl)
        paths = [self.root / folder for folder in files.folders]
        if files.partition_by is None:
            return reader.parquet(*paths)
        paths_by_base = defaultdict(list)
        for path in paths:
            paths_by_base[path.rpartition("/write=")[0]].append(path)
        dfs = (
            reader.option("basePath", base).parquet(*dirs)
            for base, dirs in paths_by_base.items()
        )
        return union_all(dfs).drop("write")

    def publish(self, **notes: Any) -> None:
        """Commit all changes atomically. Fails if another writer has published in the meantime."""
        self.notes.update(notes)
        tables = {name: asdict(files) for name, files in sorted(self.tables.items())}
        manifest = json.dumps(
            {"base": self.base, "notes": self.notes, "tables": tables}, indent=1
        )
        self.root.create_text(_release_path(self.release + 1), manifest)
        self.release += 1

    def unused_folders(self) -> list[str]:
        """List the directories no table references: superseded versions and incomplete writes."""
        referenced = {
            folder for files in self.tables.values() for folder in files.folders
        }
        referenced |= {folder.rpartition("/")[0] for folder in referenced}
        written = [
            f"{table}/{write_dir}"
            for table in self.root.names("*")
            for write_dir in self.root.names(f"{table}/write=*")
        ]
        return [self.root / folder for folder in written if folder not in referenced]


def open_output(
    spark: SparkSession, data_dir: str, out_dir: str | None, *, whole: bool = False
) -> Store:
    """Open a job's output store at ``out_dir``, or in a new scratch directory on shared storage.

    Unless the job writes a ``whole`` database, readers fall back to ``data_dir`` for other tables.
    """
    source = Folder(spark, data_dir)
    if out_dir is None:
        store = Store(spark, new_scratch_path(spark, "output"), release=0)
        _log.info("writing to %s", store.root.uri)
    elif Folder(spark, out_dir).overlaps(source):
        raise ValueError(
            f"the output folder {out_dir} overlaps the input folder {data_dir}"
        )
    else:
        store = Store(spark, out_dir)
    store.base = None if whole else source.uri
    return store


def pending_table_name(table: str) -> str:
    """Return the name of the table that holds streamed changes not yet merged into ``table``."""
    return f"{table}_waiting"


def _release_path(release: int) -> str:
    return f"{_RELEASES_DIR}/{release:09d}.json"
