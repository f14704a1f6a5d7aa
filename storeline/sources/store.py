"""Reading and writing the store's tables as Parquet.

A store is a folder holding one Parquet dataset per table, named
``<table>.parquet``.  Tables are always read under their declared schema, so a
file with other column types fails at read time instead of loading wrong data.
Writes never go over a path that is being read: every change produces a new
snapshot folder, and a snapshot is only handed out once its commit marker has
been written.
"""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from storeline.schema import ALL_SCHEMAS, STORE_SCHEMAS

COMMIT_MARKER = "_snapshot_committed"
_MARKER_SCHEMA = "table_name STRING, folder STRING"


class SchemaMismatch(ValueError):
    """A file's columns or types differ from the table's declared schema."""


def table_path(store_dir: str, name: str) -> str:
    return f"{store_dir.rstrip('/')}/{name}.parquet"


def _same_type(a: T.DataType, b: T.DataType) -> bool:
    # TIMESTAMP_NTZ written by other engines can come back as either kind.
    times = (T.TimestampType, T.TimestampNTZType)
    if isinstance(a, times) and isinstance(b, times):
        return True
    if isinstance(a, T.ArrayType) and isinstance(b, T.ArrayType):
        return _same_type(a.elementType, b.elementType)
    if isinstance(a, T.StructType) and isinstance(b, T.StructType):
        return [f.name for f in a.fields] == [f.name for f in b.fields] and all(
            _same_type(x.dataType, y.dataType) for x, y in zip(a.fields, b.fields))
    return a == b


def check_schema(actual: T.StructType, declared: T.StructType, name: str) -> None:
    """Raise SchemaMismatch unless ``actual`` has exactly the declared columns and types."""
    got = {f.name: f.dataType for f in actual.fields}
    want = {f.name: f.dataType for f in declared.fields}
    missing = sorted(set(want) - set(got))
    extra = sorted(set(got) - set(want))
    wrong = sorted(c for c in want if c in got and not _same_type(got[c], want[c]))
    if missing or extra or wrong:
        raise SchemaMismatch(
            f"{name}: missing columns {missing}, unexpected columns {extra}, wrong types {wrong}")


def read_table(spark: SparkSession, store_dir: str, name: str, verify: bool = False) -> DataFrame:
    """One table under its declared schema; ``verify`` first compares the footer of every file."""
    schema = ALL_SCHEMAS[name]
    path = table_path(store_dir, name)
    if verify:
        for file in spark.read.schema(schema).parquet(path).inputFiles():
            check_schema(spark.read.parquet(file).schema, schema, f"{name} ({file})")
    return spark.read.schema(schema).parquet(path)


@dataclass
class Store:
    """The seven store tables as DataFrames (lazily read, nothing cached)."""

    department: DataFrame
    category: DataFrame
    product: DataFrame
    shopper: DataFrame
    staff: DataFrame
    purchase: DataFrame
    order_line: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {f.name: getattr(self, f.name) for f in fields(self)}

    def replace(self, **changed: DataFrame) -> "Store":
        return Store(**{**self.tables(), **changed})


def read_store(spark: SparkSession, store_dir: str, verify: bool = False) -> Store:
    return Store(**{name: read_table(spark, store_dir, name, verify) for name in STORE_SCHEMAS})


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """Write one table as Parquet; by default refuses to replace an existing path."""
    df.write.mode(mode).parquet(path)
    return path


def write_snapshot(spark: SparkSession, tables: dict[str, DataFrame], snapshot_dir: str,
                   base_dir: str | None = None) -> str:
    """Write several tables as one snapshot: all of them, then the commit marker.

    With ``base_dir``, a store or an earlier snapshot, ``tables`` hold only the
    rows to append: the marker then also names the folders of the rows stored
    there, which are neither copied nor changed.  Readers go through
    :func:`read_snapshot`, which refuses a snapshot without the marker, so a
    failure half-way leaves nothing that looks complete.
    """
    before = store_folders(spark, base_dir) if base_dir else {}
    folders = {name: [*before.get(name, []), write_table(df, table_path(snapshot_dir, name))] for name, df in tables.items()}
    return commit_snapshot(spark, folders, snapshot_dir)


def commit_snapshot(spark: SparkSession, folders: dict[str, list[str]], snapshot_dir: str) -> str:
    """Make a snapshot visible whose tables are complete: each table's rows lie in the folders named here.

    Folders of an earlier store can be named again, so rows that stay are not copied.
    """
    marker = spark.createDataFrame([(name, folder) for name, those in folders.items() for folder in those],
                                   _MARKER_SCHEMA)
    marker.coalesce(1).write.mode("errorifexists").json(f"{snapshot_dir.rstrip('/')}/{COMMIT_MARKER}")
    return snapshot_dir


def snapshot_folders(spark: SparkSession, snapshot_dir: str) -> dict[str, list[str]]:
    """The folders that hold each table of a committed snapshot; raises if it is not committed."""
    folders: dict[str, list[str]] = {}
    for row in spark.read.schema(_MARKER_SCHEMA).json(f"{snapshot_dir.rstrip('/')}/{COMMIT_MARKER}").collect():
        folders.setdefault(row.table_name, []).append(row.folder)
    return folders


def store_folders(spark: SparkSession, store_dir: str) -> dict[str, list[str]]:
    """The folders of every table in a snapshot, or in a plain store, which has no marker."""
    try:
        return snapshot_folders(spark, store_dir)
    except AnalysisException:
        return {name: [table_path(store_dir, name)] for name in STORE_SCHEMAS}


def read_snapshot(spark: SparkSession, snapshot_dir: str, name: str) -> DataFrame:
    """One table of a committed snapshot: the rows it was based on and those it added."""
    folders = snapshot_folders(spark, snapshot_dir)
    if name not in folders:
        raise FileNotFoundError(f"{name} is not part of the committed snapshot {snapshot_dir}")
    return spark.read.schema(ALL_SCHEMAS[name]).parquet(*folders[name])


def read_folders(spark: SparkSession, folders: dict[str, list[str]]) -> Store:
    """The store whose tables lie in ``folders``, as :func:`store_folders` gives them."""
    missing = sorted(set(STORE_SCHEMAS) - set(folders))
    if missing:
        raise FileNotFoundError(f"{missing} are not part of the store")
    return Store(**{name: spark.read.schema(schema).parquet(*folders[name]) for name, schema in STORE_SCHEMAS.items()})
