"""Creating the warehouse layers and tables (idempotent).

Each layer is a Spark database and each table a Parquet table at a fixed
location under the warehouse root, declared from its schema.  Existing
databases and tables are left untouched.  After a pass has stored new data,
:func:`refresh_catalog` makes the tables show it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tallystar import schemas
from tallystar.session import new_run_root
from tallystar.storage import Warehouse


def _ddl_type(dtype) -> str:
    return dtype.simpleString()


def create_tables(wh: Warehouse, database_prefix: str = "") -> list[tuple]:
    """Create missing databases and tables; returns (layer, table, location, created)."""
    spark = wh.spark
    report = []
    for layer, tables in schemas.LAYERS.items():
        database = f"{database_prefix}{layer}"
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{wh.root}/{layer}'")
        existing = {t.name for t in spark.catalog.listTables(database) if not t.isTemporary}
        for name, (schema, _key, partitions) in tables.items():
            location = wh.path(name)
            created = name not in existing
            declared = len(schema.fields)
            if created:
                if name in schemas.REPLACEABLE:
                    schema, partitions = T.StructType([*schema.fields, T.StructField("gen", T.StringType())]), (
                        "gen", schemas.REPLACEABLE[name])
                columns = ", ".join(f"{f.name} {_ddl_type(f.dataType)}" for f in schema.fields)
                partitioned = f" PARTITIONED BY ({', '.join(partitions)})" if partitions else ""
                spark.sql(f"CREATE TABLE IF NOT EXISTS {database}.{name} ({columns}) USING parquet"
                          f"{partitioned} LOCATION '{location}'")
            report.append((layer, name, location, created, declared))
    return report


def refresh_catalog(wh: Warehouse, database_prefix: str = "") -> None:
    """Make the catalog's tables show what the warehouse stores now.

    Marts are pointed at their published version, and partitions are registered.
    """
    sql = wh.spark.sql
    for layer, tables in schemas.LAYERS.items():
        for name, (_, _, partitions) in tables.items():
            table = f"{database_prefix}{layer}.{name}"
            if wh.current_version(name) is not None:
                sql(f"ALTER TABLE {table} SET LOCATION '{wh.version_path(name, wh.current_version(name))}'")
            elif partitions or name in schemas.REPLACEABLE:
                sql(f"ALTER TABLE {table} RECOVER PARTITIONS")
            for gen, value in wh.replaced_partitions(name):
                day = "NULL" if value == "null" else f"'{value}'"
                sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION "
                    f"(gen = '{gen}', {schemas.REPLACEABLE[name]} = {day})")
            wh.spark.catalog.refreshTable(table)


def ensure_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Create the seven tables in a fresh warehouse, fill staging, create again.

    The landed payments are inserted into the staging table through the
    catalog; the second creation pass must leave every table (and the staged
    rows) as they are.  Returns that pass's report with each table's rows.
    """
    from pyspark.sql import functions as F

    from tallystar.sources import landed

    wh = Warehouse(spark, new_run_root(spark, "layout"))
    prefix = f"w{abs(hash(wh.root)) % 10**8}_"
    create_tables(wh, prefix)
    landed.staged_payments(spark, source_dir).write.insertInto(f"{prefix}stg.transactions_raw")
    report = create_tables(wh, prefix)
    rows = []
    for layer, name, location, created, columns in report:
        count = spark.table(f"{prefix}{layer}.{name}").agg(F.count(F.lit(1))).first()[0]
        rows.append((layer, name, location, created, columns, int(count)))
    return spark.createDataFrame(
        rows, "layer string, table_name string, location string, created boolean, "
              "columns int, row_count bigint")
