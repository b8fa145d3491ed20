"""Warehouse storage on plain Parquet: append tables and published versions.

Append-only tables (staging, facts, the serving table) grow by Spark's
committed appends.  Marts are replaced as a whole: each refresh is written to
a new version folder, checked there, and only then published by creating a
marker file.  Readers always take the newest published version, so a failed
write or a failed check leaves the previous version readable.

The fact and serving tables can also have some of their partitions replaced.  They are kept in
generations: rows are appended to the newest, and a replacement starts a new one
with a list of the partitions that readers no longer take from the earlier ones.
A generation can also add columns to its table; rows stored before have NULL there.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallystar import schemas
from tallystar.session import CODEC


# Where streams append to a table that keeps each load in its own folder.
STREAM_LOAD = "load=stream"


class FileSystem:
    """Minimal access to the cluster file system through Spark's Hadoop client."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark._jvm
        self._conf = spark._jsc.hadoopConfiguration()

    def _path(self, uri: str):
        path = self._jvm.org.apache.hadoop.fs.Path(uri)
        return path, path.getFileSystem(self._conf)

    def exists(self, uri: str) -> bool:
        path, fs = self._path(uri)
        return bool(fs.exists(path))

    def is_folder(self, uri: str) -> bool:
        path, fs = self._path(uri)
        return bool(fs.exists(path) and fs.getFileStatus(path).isDirectory())

    def list_names(self, uri: str) -> list[str]:
        path, fs = self._path(uri)
        if not fs.exists(path):
            return []
        return sorted(str(s.getPath().getName()) for s in fs.listStatus(path))

    def data_files(self, uri: str) -> list[str]:
        """The data files of a dataset: the path itself, or the files directly in its folder."""
        path, fs = self._path(uri)
        found = (str(s.getPath()) for s in fs.listStatus(path) if s.isFile())
        return sorted(f for f in found if f.rsplit("/", 1)[-1][0] not in "_.")

    def file_sizes(self, uri: str) -> list[tuple[str, int]]:
        """The data files directly in a folder, with their sizes in bytes."""
        path, fs = self._path(uri)
        found = ((str(s.getPath()), int(s.getLen())) for s in fs.listStatus(path) if s.isFile())
        return sorted((name, size) for name, size in found if name.rsplit("/", 1)[-1][0] not in "_.")

    def write_text(self, uri: str, text: str) -> None:
        """Create a small text file; fails if it already exists (write-once).

        The text is written under another name first, so readers see all of
        it or no file.
        """
        path, fs = self._path(uri)
        draft, _ = self._path(f"{uri.rpartition('/')[0]}/.draft-{uuid.uuid4().hex}")
        out = fs.create(draft, False)
        out.write(bytearray(text.encode("utf-8")))
        out.close()
        if fs.exists(path) or not fs.rename(draft, path):
            fs.delete(draft, False)
            raise FileExistsError(uri)

    def read_text(self, uri: str) -> str | None:
        path, fs = self._path(uri)
        if not fs.exists(path):
            return None
        stream = fs.open(path)
        try:
            chunks = []
            buf = self._jvm.java.io.BufferedReader(self._jvm.java.io.InputStreamReader(stream, "UTF-8"))
            line = buf.readLine()
            while line is not None:
                chunks.append(str(line))
                line = buf.readLine()
            return "\n".join(chunks)
        finally:
            stream.close()


class CheckFailed(ValueError):
    """A data-quality check failed; the message names the compared values."""


@dataclass
class Published:
    """Outcome of a versioned write: published, or kept back by a failed check."""

    table: str
    version: int
    path: str
    rows: int
    published: bool = True
    failures: int = 0
    report: str | None = None


class Warehouse:
    """Tables of one warehouse under a root folder, ``<root>/<layer>/<table>``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fs = FileSystem(spark)
        self._markers: dict[str, str] = {}  # written once, so read once

    # -- layout -----------------------------------------------------------
    def path(self, table: str) -> str:
        for layer, tables in schemas.LAYERS.items():
            if table in tables:
                return f"{self.root}/{layer}/{table}"
        return f"{self.root}/extra/{table}"

    def schema_of(self, table: str) -> T.StructType | None:
        """The table's declared columns, and those added to it in this warehouse."""
        declared = {name: found[0] for tables in schemas.LAYERS.values() for name, found in tables.items()} \
            | schemas.SIDE_TABLES
        if table not in declared:
            return None
        added = self.added_columns(table)
        return T.StructType([*declared[table].fields, *(schemas.LATER_COLUMNS[name] for name in added)])

    def added_columns(self, table: str) -> list[str]:
        return [line[1:] for lines in self._generation_lines(table) for line in lines if line.startswith("+")]

    def conform(self, table: str, df: DataFrame) -> DataFrame:
        """The rows in the columns and types of a table; added columns that they lack are NULL."""
        lacking = {name: F.lit(None) for name in self.added_columns(table) if name not in df.columns}
        return schemas.conform(df.withColumns(lacking) if lacking else df, self.schema_of(table))

    def empty(self, schema: T.StructType) -> DataFrame:
        return self.spark.createDataFrame([], schema)

    def without_erased(self, table: str, df: DataFrame) -> DataFrame:
        """Rows but for those of erased clients; every write goes through this, so that no load brings them back.

        Broker messages that could not be staged count by the client in their text.
        """
        if table == "erased_clients" or not {"client_id", "payload"} & {*df.columns} or not self.has_data("erased_clients"):
            return df
        named = F.regexp_extract("payload", r'"client_id"\s*:\s*"?(-?\d+)', 1).try_cast("bigint")
        client = df["client_id"] if "client_id" in df.columns else named
        erased = self.read("erased_clients").select(F.col("client_id").alias("_erased"))
        return df.join(erased, client == F.col("_erased"), "left_anti")

    # -- append tables ----------------------------------------------------
    def has_data(self, table: str) -> bool:
        """True once any write to the table has committed."""
        path = self.path(table)
        if self.fs.exists(f"{path}/_SUCCESS") or self.loads(table) or self.streamed_before(table):
            return True
        return any(self.fs.exists(f"{path}/{n}/_SUCCESS")
                   for n in self.fs.list_names(path) if "=" in n)

    def loads(self, table: str) -> list[str]:
        """Folders of committed loads, for a table that keeps each load in its own.

        A load of files is committed by the list of its files, a stream's folder
        by its first completed write.
        """
        path = self.path(table)
        if table in schemas.REPLACEABLE:
            names = self.fs.list_names(path)
            return [f"{path}/gen={name}" for name, _ in self._generations(table) if f"gen={name}" in names]
        stream = self.stream_folder(table)
        return [f"{path}/{name}" for name in self.fs.list_names(path)
                if (name == stream and self.fs.exists(f"{path}/{name}/_SUCCESS"))
                or (name.startswith("load=") and not name.startswith(STREAM_LOAD) and self.fs.exists(f"{path}/{name}/_files"))]

    def stream_folder(self, table: str) -> str:
        """Where streams append to a table; each generation has a folder of its own."""
        name = self._generations(table)[-1][0]
        return STREAM_LOAD if name == "first" else f"{STREAM_LOAD}-{name}"

    def streamed_before(self, table: str) -> str | None:
        """The folder of rows that streams appended before the newest generation, if any.

        Streams that read the table take the original files and don't see this folder.
        """
        folder = f"{self.path(table)}/_streamed/{self._generations(table)[-1][0]}"
        return folder if table not in schemas.REPLACEABLE and self.fs.exists(f"{folder}/_SUCCESS") else None

    def stored_files(self, table: str) -> list[str]:
        """The data files of all committed loads of a table that keeps each load in its own folder."""
        before = self.streamed_before(table)
        return [name for load in self.loads(table) + ([before] if before else []) for name in self.fs.data_files(load)]

    def read(self, table: str, schema: T.StructType | None = None) -> DataFrame:
        """An append table, or an empty frame of its schema if never written."""
        schema = schema or self.schema_of(table)
        if not self.has_data(table):
            if schema is None:
                raise KeyError(f"unknown table {table}")
            return self.empty(schema)
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        loads, before = self.loads(table), self.streamed_before(table)
        if before and not loads:
            return self.read_path(before, schema)
        df = reader.option("basePath", self.path(table)).parquet(*(loads or [self.path(table)]))
        if before:
            df = df.select(*schema.fieldNames()).unionByName(self.read_path(before, schema))
        if table in schemas.REPLACEABLE:
            hidden = set()
            for name, replaced in reversed(self._generations(table)):
                if hidden:
                    df = df.where((F.col("gen") != name) | ~self._in_partitions(table, hidden))
                hidden |= replaced
        return df.select(*(schema.fieldNames() if schema is not None else df.columns))

    def streamed_rows(self, table: str) -> DataFrame | None:
        """The rows that streams have appended to a table that keeps each load in its own folder."""
        stream, before = f"{self.path(table)}/{self.stream_folder(table)}", self.streamed_before(table)
        folders = [folder for folder in (before, stream) if folder and self.fs.exists(f"{folder}/_SUCCESS")]
        return reduce(DataFrame.unionByName, (self.read_path(f, self.schema_of(table)) for f in folders)) if folders else None

    def _generations(self, table: str) -> list[tuple[str, set[str]]]:
        """Generations of a table, oldest first, each with the partitions that it replaced."""
        return [("first", set())] + [(name, {line for line in lines if not line.startswith("+")})
                                     for name, *lines in self._generation_lines(table)]

    def _generation_lines(self, table: str) -> list[list[str]]:
        """For each generation but the first: its name, the partitions replaced, and the columns added, after a +."""
        folder = f"{self.path(table)}/_generations"
        markers = [f"{folder}/{name}" for name in self.fs.list_names(folder) if name.isdigit()]
        for marker in markers:
            if marker not in self._markers:
                self._markers[marker] = self.fs.read_text(marker)
        return [self._markers[marker].split("\n") for marker in markers]

    def _next_generation(self, table: str) -> tuple[str, str]:
        """A new generation's name, and the marker that commits it."""
        number = len(self._generations(table))
        return f"g{number}-{uuid.uuid4().hex[:8]}", f"{self.path(table)}/_generations/{number:06d}"

    def add_columns(self, table: str, columns: Sequence[str], streamed: DataFrame | None = None) -> None:
        """Add columns to a table; its rows have NULL there.

        Where streams append to the table, ``streamed`` takes the place of the rows that
        they have appended, at the same moment.
        """
        name, marker = self._next_generation(table)
        if streamed is not None:
            self._write(table, self.without_erased(table, streamed), f"_streamed/{name}", ())
        elif self.streamed_rows(table) is not None:
            raise ValueError(f"{table} has streamed rows")
        self.fs.write_text(marker, "\n".join([name, *(f"+{column}" for column in columns)]))

    def replaced_partitions(self, table: str) -> list[tuple[str, str]]:
        """Generation and partition value of rows that a later generation has replaced."""
        if table not in schemas.REPLACEABLE:
            return []
        found = self._generations(table)
        return [(name, value) for k, (name, _) in enumerate(found)
                for value in sorted(set().union(*(replaced for _, replaced in found[k + 1:])))]

    @staticmethod
    def _in_partitions(table: str, values) -> Column:
        """A filter on partition values as text (NULL is 'null'); it prunes folders."""
        return F.coalesce(F.col(schemas.REPLACEABLE[table]).cast("string"), F.lit("null")).isin(*sorted(values))

    def read_partitions(self, table: str, values) -> DataFrame:
        """The rows of some partitions of a replaceable table, named by their values as text."""
        return self.read(table).where(self._in_partitions(table, values))

    def replace_partitions(self, table: str, df: DataFrame, values,
                           prepare: Callable[[DataFrame], DataFrame], add_columns: Sequence[str] = ()) -> int:
        """Put ``df`` in the place of the named partitions' rows; returns the rows written.

        Rows of ``df`` in other partitions are added to those, and ``add_columns`` to the
        table.  Readers see all of it or nothing, and the files of other partitions stay as they are.  One
        writer at a time: of two replacements that overlap, the later one fails.
        """
        name, marker = self._next_generation(table)
        rows = self._write(table, prepare(self.without_erased(table, df)), f"gen={name}", (schemas.REPLACEABLE[table],))
        self.fs.write_text(marker, "\n".join([name, *sorted(values), *(f"+{column}" for column in add_columns)]))
        return rows

    def partition_files(self, table: str) -> dict[str, list[tuple[str, int]]]:
        """Files of a replaceable table that readers take, with their bytes, by partition value as text."""
        replaced, found = set(self.replaced_partitions(table)), {}
        for folder in self.loads(table):
            for name in self.fs.list_names(folder):
                value = name.partition("=")[2]
                value = "null" if value == "__HIVE_DEFAULT_PARTITION__" else value
                if "=" in name and (folder.rpartition("gen=")[2], value) not in replaced:
                    found.setdefault(value, []).extend(self.fs.file_sizes(f"{folder}/{name}"))
        return {value: files for value, files in found.items() if files}

    def generation(self, table: str) -> int:
        """The number of the newest generation of a replaceable table, from 0."""
        return len(self._generations(table)) - 1

    def partitions_since(self, table: str, generation: int) -> set[str]:
        """Partitions that later generations than this one have replaced or added to."""
        values = set()
        for name, replaced in self._generations(table)[generation + 1:]:
            written = {n.partition("=")[2] for n in self.fs.list_names(f"{self.path(table)}/gen={name}") if "=" in n}
            values |= replaced | {"null" if v == "__HIVE_DEFAULT_PARTITION__" else v for v in written}
        return values

    def watermark(self, table: str, key: str = "tx_id") -> int:
        """Largest ``key`` in an append table, 0 when empty, read from file footers.

        The maximum is pushed down to the Parquet reader, which answers it
        from row-group statistics, so an hourly run reads footers instead of
        the whole key column.  The two settings this needs are switched on
        for this read only and restored afterwards.
        """
        if not self.has_data(table):
            return 0
        conf = self.spark.conf
        wanted = {"spark.sql.parquet.aggregatePushdown": "true",
                  "spark.sql.sources.useV1SourceList": "avro,csv,json,kafka,orc,text"}
        saved = {k: conf.get(k, None) for k in wanted}
        try:
            for k, v in wanted.items():
                conf.set(k, v)
            value = self.spark.read.schema(self.schema_of(table)).option("basePath", self.path(table)) \
                .parquet(*(self.loads(table) or [self.path(table)])).agg(F.max(key)).first()[0]
        finally:
            for k, v in saved.items():
                if v is None:
                    conf.unset(k)
                else:
                    conf.set(k, v)
        return int(value or 0)

    def append(self, table: str, df: DataFrame, partition_by: Sequence[str] = (),
               prepare: Callable[[DataFrame], DataFrame] | None = None,
               folder: str | None = None) -> int:
        """Append ``df`` and return the number of rows written.

        The count is observed during the write itself (after any shuffle in
        ``prepare``), so the data is computed once.
        """
        df = self.without_erased(table, df)
        if prepare is not None:
            df = prepare(df)
        if table in schemas.REPLACEABLE:
            folder = f"gen={self._generations(table)[-1][0]}"
        elif folder == STREAM_LOAD:
            folder = self.stream_folder(table)
        return self._write(table, df, folder, partition_by)

    def _write(self, table: str, df: DataFrame, folder: str | None, partition_by: Sequence[str]) -> int:
        obs = Observation(f"append_{table}")
        observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
        writer = observed.write.mode("append").option("compression", CODEC)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(table) + (f"/{folder}" if folder else ""))
        return int(obs.get["rows"])

    def store_failures(self, report: DataFrame, what: str) -> tuple[int, str]:
        """Write all rows of a report that are not ok; return their number and where they are."""
        path = f"{self.root}/reports/{what}-{uuid.uuid4().hex[:12]}"
        report.where(~F.col("ok")).write.parquet(path)
        return self.spark.read.parquet(path).count(), path

    # -- published versions -------------------------------------------------
    def _versions_dir(self, table: str) -> str:
        return f"{self.path(table)}/_published"

    def _written_dir(self, table: str) -> str:
        return f"{self.path(table)}/_written"

    def latest_written(self, table: str) -> tuple[int, str] | None:
        """Newest completely written version (published or held back) and its folder."""
        names = [n for n in self.fs.list_names(self._written_dir(table)) if n.isdigit()]
        if not names:
            return None
        version = max(int(n) for n in names)
        folder = self.fs.read_text(f"{self._written_dir(table)}/{version:06d}")
        return version, f"{self.path(table)}/{folder.strip()}"

    def current_version(self, table: str) -> int | None:
        names = [n for n in self.fs.list_names(self._versions_dir(table)) if n.isdigit()]
        return max(int(n) for n in names) if names else None

    def version_path(self, table: str, version: int) -> str:
        """Folder of a published version (recorded in its marker file)."""
        name = self.fs.read_text(f"{self._versions_dir(table)}/{version:06d}")
        if not name:
            raise KeyError(f"{table} has no published version {version}")
        return f"{self.path(table)}/{name.strip()}"

    def read_path(self, path: str, schema: T.StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(path).select(*schema.fieldNames())

    def read_version(self, table: str, version: int, schema: T.StructType | None = None) -> DataFrame:
        schema = schema or self.schema_of(table)
        return self.read_path(self.version_path(table, version), schema)

    def read_published(self, table: str, schema: T.StructType | None = None) -> DataFrame:
        """The newest published version, or an empty frame when none exists."""
        schema = schema or self.schema_of(table)
        version = self.current_version(table)
        if version is None:
            return self.empty(schema)
        return self.spark.read.schema(schema).parquet(self.version_path(table, version)) \
            .select(*schema.fieldNames())

    def publish(self, table: str, df: DataFrame,
                checks: Sequence[Callable[[DataFrame], DataFrame]] = (),
                schema: T.StructType | None = None, version: int | None = None,
                strict: bool = True) -> Published:
        """Write a new version, run ``checks`` on it, then publish it.

        Each check takes the written version and returns a report with an
        ``ok`` column; any false row raises :class:`CheckFailed` and leaves
        the previous version current (with ``strict=False`` the outcome is
        returned instead).  Readers in this session also see the table as a
        temporary view of the same name.
        """
        schema = schema or self.schema_of(table)
        if version is None:
            written = self.latest_written(table)
            version = max(self.current_version(table) or 0, written[0] if written else 0) + 1
        # A fresh folder per attempt: a retried or failed write never meets
        # an earlier attempt's files, and nothing is overwritten.
        folder = f"version-{version:06d}-{uuid.uuid4().hex[:8]}"
        target = f"{self.path(table)}/{folder}"
        df = self.without_erased(table, schemas.conform(df, schema) if schema is not None else df)
        obs = Observation(f"publish_{table}")
        df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists") \
            .option("compression", CODEC).parquet(target)
        rows = int(obs.get["rows"])
        self.fs.write_text(f"{self._written_dir(table)}/{version:06d}", folder)
        written = self.spark.read.schema(schema).parquet(target)
        for check in checks:
            failures, report = self.store_failures(check(written), table)
            if failures:
                if strict:
                    raise CheckFailed(f"{table} version {version} not published: {failures} rows fail, see {report}")
                return Published(table, version, target, rows, False, failures, report)
        marker = f"{self._versions_dir(table)}/{version:06d}"
        if self.fs.exists(marker):
            raise CheckFailed(f"{table} version {version} was already published")
        self.fs.write_text(marker, folder)
        written.createOrReplaceTempView(table)
        return Published(table, version, target, rows)
