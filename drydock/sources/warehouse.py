"""The warehouse store: five Parquet tables under one root folder.

Each commit writes its rows into new folders (``<root>/<table>/c<seq>``),
never into a folder a plan may be reading, and then records itself in the
manifest (a file ``<root>/_manifest/c<seq>-...``).  A table is the list of folders
committed for it since it was last replaced, so:

* an append adds a folder (dimension members, then facts);
* a keyed update rewrites the files that hold a matched row into a new folder;
  the table then lists that folder and the files that stay, because Parquet
  files cannot be updated in place;
* a handle (``Warehouse``) is an immutable snapshot, and the manifest lets a
  restarted job reopen the last committed state.  Folders written by a job
  that stopped before its manifest entry are simply not part of any table.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass, field, replace
from functools import cache
from urllib.parse import unquote

from pyspark import SparkContext
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from drydock.operators.facts import by_key
from drydock.schema import WAREHOUSE_SCHEMAS, WAREHOUSE_TABLES, conform, no_rows

MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.IntegerType()),
        T.StructField("tabela", T.StringType()),
        T.StructField("acao", T.StringType()),
        T.StructField("caminho", T.StringType()),
        T.StructField("etiqueta", T.StringType()),
    ]
)


@dataclass(frozen=True)
class Warehouse:
    """A snapshot of the warehouse: table -> committed Parquet folders."""

    spark: SparkSession = field(repr=False, compare=False)
    root: str
    tables: dict[str, tuple[str, ...]]
    seq: int = 0
    labels: tuple[str, ...] = ()

    # -- reading ---------------------------------------------------------
    def read(self, table: str) -> DataFrame:
        schema = WAREHOUSE_SCHEMAS[table]
        paths = self.tables.get(table, ())
        if not paths:
            return no_rows(self.spark, schema)
        return self.spark.read.schema(schema).parquet(*paths).select(*schema.fieldNames())

    @property
    def fact(self) -> DataFrame:
        return self.read("f_viagem")

    def added_since(self, earlier: Warehouse, table: str) -> DataFrame:
        """Rows appended to ``table`` after the snapshot ``earlier``, without reading older ones."""
        schema = WAREHOUSE_SCHEMAS[table]
        known = set(earlier.tables.get(table, ()))
        if not known <= set(self.tables.get(table, ())):
            raise ValueError(f"{table} was rewritten since the earlier snapshot")
        paths = [p for p in self.tables.get(table, ()) if p not in known]
        return replace(self, tables={table: tuple(paths)}).read(table) if paths else no_rows(self.spark, schema)

    # -- writing ---------------------------------------------------------
    def stage(self, df: DataFrame, name: str) -> DataFrame:
        """Materialise intermediate rows under the warehouse folder and read them back.

        The rows are computed once and then read from shared storage by every
        later step, retry or lost-executor recomputation; the Parquet copy
        also gives the planner real sizes (small mappings get broadcast).
        """
        path = f"{self.root}/_staging/c{self.seq + 1:06d}-{name}-{uuid.uuid4().hex[:8]}"
        df.write.mode("errorifexists").parquet(path)
        return self.spark.read.parquet(path)

    def commit(
        self,
        appends: dict[str, DataFrame] | None = None,
        replacements: dict[str, DataFrame] | None = None,
        label: str = "",
        extra: dict[str, DataFrame] | None = None,
    ) -> Warehouse:
        """Write rows as one commit and return the new snapshot.

        ``extra`` holds side tables (load reports) written under the commit's
        folder and listed in the manifest with action 'extra'.
        """
        return self.commit_written(
            {t: (self.write(t, df),) for t, df in (appends or {}).items()}, label, extra,
            {t: self.write(t, df) for t, df in (replacements or {}).items()},
        )

    def write(self, table: str, df: DataFrame) -> str:
        """Write rows of ``table`` in declared types to a new folder that no snapshot lists yet.

        They can be read back with :meth:`written` and checked before
        :meth:`commit_written` makes them part of the table.
        """
        path = f"{self.root}/{table}/{_attempt(self.seq + 1)}"
        conform(df, WAREHOUSE_SCHEMAS[table]).write.mode("errorifexists").parquet(path)
        return path

    def written(self, table: str, path: str) -> DataFrame:
        return replace(self, tables={table: (path,)}).read(table)

    def files_with(self, table: str, keys: DataFrame, key: str) -> dict[str, int]:
        """The files of ``table`` that hold rows whose ``key`` is among ``keys``, with their number.

        The driver reads file names and counts only.
        """
        paths = self.tables.get(table, ())
        if not paths:
            return {}
        rows = self.spark.read.schema(WAREHOUSE_SCHEMAS[table]).parquet(*paths).select(key, F.col("_metadata.file_path").alias("file"))
        held = rows.join(by_key(keys.select(key)), key, "left_semi").groupBy("file").agg(F.count(F.lit(1)).alias("n"))
        return {r.file: r.n for r in held.collect()}

    def commit_rewritten(self, table: str, files: list[str], path: str, label: str = "",
                         extra: dict[str, DataFrame] | None = None) -> Warehouse:
        """Put the folder ``path``, already written, in the place of ``files`` of ``table``; its other files stay."""
        gone = {_short(f) for f in files}
        folders = {f.split("/")[0] for f in gone}
        kept: list[str] = []
        replaced = 0
        for stored in self.tables[table]:
            if _short(stored) not in gone and _short(stored).split("/")[-1] not in folders:
                kept.append(stored)
                continue
            held = self.spark.read.schema(WAREHOUSE_SCHEMAS[table]).parquet(stored).inputFiles()
            others = [f for f in held if _short(f) not in gone]
            replaced += len(held) - len(others)
            kept += others
        if replaced != len(gone):
            raise ValueError(f"{len(gone)} files to replace, but {table} lists {replaced} of them")
        return self.commit_written({table: tuple(kept)}, label, extra, replacements={table: path})

    def commit_written(
        self,
        appends: dict[str, tuple[str, ...]],
        label: str = "",
        extra: dict[str, DataFrame] | None = None,
        replacements: dict[str, str] | None = None,
    ) -> Warehouse:
        """Commit folders of rows that are already written.

        The commit only records the folders in the manifest, so its cost does
        not depend on how many rows they hold.
        """
        seq = self.seq + 1
        tables = dict(self.tables)
        entries: list[tuple] = []
        for table, path in (replacements or {}).items():
            tables[table] = (path,)
            entries.append((seq, table, "replace", path, label))
        for table, paths in appends.items():
            tables[table] = tables.get(table, ()) + tuple(paths)
            entries.extend((seq, table, "append", p, label) for p in paths)
        for name, df in (extra or {}).items():
            path = f"{self.root}/_{name}/{_attempt(seq)}"
            df.write.mode("errorifexists").parquet(path)
            entries.append((seq, name, "extra", path, label))
        return self._record(seq, tables, entries, label)

    def _record(self, seq: int, tables: dict[str, tuple[str, ...]], entries: list[tuple], label: str) -> Warehouse:
        if not entries:
            entries.append((seq, "", "noop", "", label))
        _write_manifest(self.spark, self.root, seq, entries)
        return replace(self, tables=tables, seq=seq, labels=self.labels + ((label,) if label else ()))

    def clone_to(self, root: str, label: str = "clone") -> Warehouse:
        """A new warehouse at ``root`` that starts from this snapshot.

        Data folders are immutable, so the clone lists the same folders in its
        own manifest instead of copying rows; its later commits go under
        ``root`` and leave this snapshot untouched.  Side tables come along.
        """
        root = root.rstrip("/")
        entries = [(1, t, "append", p, label) for t, paths in self.tables.items() for p in paths]
        entries += [(1, r.tabela, "extra", r.caminho, r.etiqueta) for r in _manifest_rows(self.spark, self.root)
                    if r.acao == "extra" and r.seq <= self.seq]
        if not entries:
            entries = [(1, "", "noop", "", label)]
        _write_manifest(self.spark, root, 1, entries)
        return replace(self, root=root, seq=1, labels=(label,))

    def extras(self, name: str) -> DataFrame | None:
        """A side table: its rows of all commits up to this snapshot."""
        rows = _manifest_rows(self.spark, self.root)
        paths = [r.caminho for r in rows if r.acao == "extra" and r.tabela == name and r.seq <= self.seq]
        if not paths:
            return None
        return self.spark.read.parquet(*paths)


def _short(path: str) -> str:
    """The last two parts of a path: they tell files apart however Spark spells what comes before."""
    return "/".join(unquote(path).rstrip("/").split("/")[-2:])


def _attempt(seq: int) -> str:
    """A folder name of its own for each try at a commit: one that stopped before its manifest entry doesn't count."""
    return f"c{seq:06d}-{uuid.uuid4().hex[:12]}"


def _write_manifest(spark: SparkSession, root: str, seq: int, entries: list[tuple]) -> None:
    """Write one commit's manifest entries as one file.

    No Spark job runs for it, so a load may commit thousands of small batches.
    The file gets its visible name once it is whole: a commit that stops
    before that doesn't count.
    """
    sc = spark.sparkContext
    path = _path_class(sc)
    name = f"c{seq:06d}-{uuid.uuid4().hex[:12]}.json"
    partial, whole = path(f"{root}/_manifest/_{name}"), path(f"{root}/_manifest/{name}")
    files = whole.getFileSystem(sc._jsc.hadoopConfiguration())
    out = files.create(partial, False)
    try:
        lines = [json.dumps(dict(zip(MANIFEST_SCHEMA.fieldNames(), entry))) + "\n" for entry in entries]
        out.write("".join(lines).encode())
    finally:
        out.close()
    if not files.rename(partial, whole):
        raise OSError(f"commit {seq} could not be recorded in {root}/_manifest")


@cache
def _path_class(sc: SparkContext):
    """Hadoop's path class, looked up once for each application."""
    return sc._jvm.org.apache.hadoop.fs.Path


def empty_warehouse(spark: SparkSession, root: str) -> Warehouse:
    """A new warehouse: the five tables exist with their schemas and no rows."""
    return Warehouse(spark, root.rstrip("/"), {t: () for t in WAREHOUSE_TABLES})


def _manifest_rows(spark: SparkSession, root: str) -> list:
    try:
        df = spark.read.schema(MANIFEST_SCHEMA).option("recursiveFileLookup", "true").json(f"{root}/_manifest")
        return sorted(df.collect(), key=lambda r: r.seq)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return []


def open_warehouse(spark: SparkSession, root: str) -> Warehouse:
    """Reopen the last committed state.

    The manifest is metadata, a few rows per commit, so it is read to the
    driver; table rows never are.
    """
    root = root.rstrip("/")
    rows = _manifest_rows(spark, root)
    wh = empty_warehouse(spark, root)
    tables = dict(wh.tables)
    labels: list[str] = []
    seq = 0
    for r in rows:
        seq = max(seq, r.seq)
        if r.etiqueta and (not labels or labels[-1] != r.etiqueta):
            labels.append(r.etiqueta)
        if r.acao == "append":
            tables[r.tabela] = tables.get(r.tabela, ()) + (r.caminho,)
        elif r.acao == "replace":
            tables[r.tabela] = (r.caminho,)
    return replace(wh, tables=tables, seq=seq, labels=tuple(labels))
