"""Client and merchant dimensions, loaded first-write-wins from the exports.

A client's dimension row is its earliest exported version; later versions
never change a loaded client (their history is kept separately, see
:mod:`tallystar.plans.history`).  Text is copied as exported: no trimming,
case folding or normalisation, so the dimension is a faithful key lookup.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar import schemas
from tallystar.operators.dedup import first_per_key
from tallystar.operators.keyed import insert_if_absent
from tallystar.session import new_run_root
from tallystar.sources import landed
from tallystar.storage import Warehouse


def client_dimension_rows(export: DataFrame) -> DataFrame:
    """One row per client_id: the version with the earliest ``exported_at``."""
    first = first_per_key(export.where(F.col("client_id").isNotNull()), ["client_id"],
                          [F.col("exported_at").asc_nulls_last()])
    return schemas.conform(first, schemas.DIM_CLIENT)


def merchant_dimension_rows(directory: DataFrame) -> DataFrame:
    """One row per merchant_id of the merchant directory."""
    first = first_per_key(directory.where(F.col("merchant_id").isNotNull()), ["merchant_id"], [])
    return schemas.conform(first, schemas.DIM_MERCHANT)


def load_client_dimension(wh: Warehouse, export: DataFrame) -> int:
    """Insert clients not yet in the dimension; returns the rows added."""
    new_rows = insert_if_absent(client_dimension_rows(export), wh.read("dim_client"), ["client_id"])
    return wh.append("dim_client", new_rows)


def load_merchant_dimension(wh: Warehouse, directory: DataFrame) -> int:
    """Insert merchants not yet in the dimension; returns the rows added."""
    new_rows = insert_if_absent(merchant_dimension_rows(directory), wh.read("dim_merchant"),
                                ["merchant_id"])
    return wh.append("dim_merchant", new_rows)


def load_dim_client(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the client dimension into an empty warehouse and return it."""
    wh = Warehouse(spark, new_run_root(spark, "dim-client"))
    load_client_dimension(wh, landed.client_export(spark, source_dir))
    return wh.read("dim_client")


def load_dim_merchant(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the merchant dimension into an empty warehouse and return it."""
    wh = Warehouse(spark, new_run_root(spark, "dim-merchant"))
    load_merchant_dimension(wh, landed.merchant_export(spark, source_dir))
    return wh.read("dim_merchant")
