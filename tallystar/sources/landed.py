"""Landed input tables, read with their declared schemas (no inference).

A source folder holds one Parquet dataset per input, named after the table
(``transactions_raw.parquet``, ``client_export.parquet``, ...).  Column
pruning and filters pushed by later operators reach these scans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tallystar import schemas

INPUT_SCHEMAS: dict[str, T.StructType] = {
    "transactions_raw": schemas.TRANSACTIONS_RAW,
    "client_export": schemas.CLIENT_EXPORT,
    "merchant_export": schemas.MERCHANT_EXPORT,
    "payment_messages": schemas.PAYMENT_MESSAGES,
}


def input_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One landed input table with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(input_path(source_dir, name))


def staged_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_input(spark, source_dir, "transactions_raw")


def client_export(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_input(spark, source_dir, "client_export")


def merchant_export(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_input(spark, source_dir, "merchant_export")


def payment_messages(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_input(spark, source_dir, "payment_messages")
