"""Declared schemas of the warehouse tables, by layer.

Inputs are read with these schemas (never inferred), and every job casts its
output to the declared types so that an overflow fails loudly under ANSI mode
instead of producing a silently different column type.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY_12 = T.DecimalType(12, 2)   # original amounts
MONEY_14 = T.DecimalType(14, 2)   # rouble amounts and averages
MONEY_16 = T.DecimalType(16, 2)   # mart totals
MONEY_38 = T.DecimalType(38, 2)   # open-ended report sums
PERCENT = T.DecimalType(5, 2)     # 0.00 to 100.00
TS = T.TimestampNTZType()


_SIMPLE = {
    "bigint": T.LongType(), "int": T.IntegerType(), "string": T.StringType(),
    "date": T.DateType(), "timestamp_ntz": T.TimestampNTZType(), "boolean": T.BooleanType(),
    "double": T.DoubleType(),
}


def _type(name: str) -> T.DataType:
    name = name.strip()
    if name.startswith("decimal("):
        precision, scale = name[len("decimal("):-1].split(",")
        return T.DecimalType(int(precision), int(scale))
    return _SIMPLE[name]


def ddl_schema(ddl: str) -> T.StructType:
    """A StructType from ``"name type, ..."`` (usable before a session exists)."""
    fields = []
    depth, start = 0, 0
    parts = []
    for i, ch in enumerate(ddl):
        depth += ch == "("
        depth -= ch == ")"
        if ch == "," and depth == 0:
            parts.append(ddl[start:i])
            start = i + 1
    parts.append(ddl[start:])
    for part in parts:
        name, dtype = part.strip().split(" ", 1)
        fields.append(T.StructField(name, _type(dtype), True))
    return T.StructType(fields)


# Landed inputs
TRANSACTIONS_RAW = ddl_schema(
    "tx_id bigint, client_id bigint, merchant_id bigint, amount decimal(12,2), "
    "currency string, status string, tx_ts timestamp_ntz, loaded_at timestamp_ntz")
CLIENT_EXPORT = ddl_schema(
    "client_id bigint, full_name string, city string, segment string, "
    "registered_at date, exported_at timestamp_ntz")
MERCHANT_EXPORT = ddl_schema("merchant_id bigint, merchant_name string, category string")
PAYMENT_MESSAGES = ddl_schema(
    "topic string, msg_partition int, msg_offset bigint, msg_key string, "
    "payload string, broker_ts timestamp_ntz")

# Star schema
DIM_CLIENT = ddl_schema(
    "client_id bigint, full_name string, city string, segment string, registered_at date")
DIM_MERCHANT = ddl_schema("merchant_id bigint, merchant_name string, category string")
FACT_TRANSACTIONS = ddl_schema(
    "tx_id bigint, client_id bigint, merchant_id bigint, tx_ts timestamp_ntz, tx_date date, "
    "amount decimal(12,2), currency string, amount_rub decimal(14,2), status string, "
    "loaded_at timestamp_ntz")
FACT_QUARANTINE = ddl_schema(
    "tx_id bigint, client_id bigint, merchant_id bigint, tx_ts timestamp_ntz, tx_date date, "
    "amount decimal(12,2), currency string, amount_rub decimal(14,2), status string, "
    "loaded_at timestamp_ntz, missing string")

# Marts
DAILY_CITY_CATEGORY = ddl_schema(
    "report_date date, city string, category string, tx_total bigint, tx_success bigint, "
    "tx_declined bigint, sum_rub decimal(16,2), avg_check_rub decimal(14,2), "
    "declined_share decimal(5,2), updated_at timestamp_ntz")
CLIENT_STATS = ddl_schema(
    "client_id bigint, full_name string, city string, segment string, tx_count bigint, "
    "total_rub decimal(16,2), avg_check_rub decimal(14,2), declined_share decimal(5,2), "
    "last_tx_ts timestamp_ntz, updated_at timestamp_ntz")

# Serving layer
TRANSACTIONS_WIDE = ddl_schema(
    "tx_id bigint, tx_ts timestamp_ntz, tx_date date, client_id bigint, city string, "
    "segment string, merchant_id bigint, category string, amount decimal(12,2), "
    "currency string, amount_rub decimal(14,2), status string, loaded_at timestamp_ntz, "
    "tx_month int")

# Client history (type 2 slowly changing dimension)
CLIENT_HISTORY = ddl_schema(
    "client_id bigint, full_name string, city string, segment string, registered_at date, "
    "valid_from timestamp_ntz, valid_to timestamp_ntz, is_current boolean")

# Layer -> table -> (schema, key columns, partition columns)
LAYERS: dict[str, dict[str, tuple[T.StructType, tuple[str, ...], tuple[str, ...]]]] = {
    "stg": {
        "transactions_raw": (TRANSACTIONS_RAW, (), ()),
    },
    "dds": {
        "dim_client": (DIM_CLIENT, ("client_id",), ()),
        "dim_merchant": (DIM_MERCHANT, ("merchant_id",), ()),
        "fact_transactions": (FACT_TRANSACTIONS, ("tx_id",), ()),
    },
    "mart": {
        "daily_city_category": (DAILY_CITY_CATEGORY, ("report_date", "city", "category"), ()),
        "client_stats": (CLIENT_STATS, ("client_id",), ()),
    },
    "dwh": {
        "transactions_wide": (TRANSACTIONS_WIDE, ("tx_id",), ("tx_month",)),
    },
}

# Columns that a warehouse can have besides, once they are added to it.
LATER_COLUMNS = ddl_schema("device string")

# Tables of which single partitions can be replaced, with their partition column.
REPLACEABLE = {"fact_transactions": "tx_date", "transactions_wide": "tx_month"}

# Side tables: quarantines, the clean staging split and the client history.
SIDE_TABLES: dict[str, T.StructType] = {
    "fact_quarantine": FACT_QUARANTINE,
    # Quarantined payments that have reached the fact table since.
    "quarantine_released": ddl_schema("tx_id bigint, released_at timestamp_ntz"),
    "client_history": CLIENT_HISTORY,
    "staging_clean": TRANSACTIONS_RAW,
    "staging_quarantine": ddl_schema("tx_id bigint, loaded_at timestamp_ntz, rule string"),
    "message_quarantine": ddl_schema(
        "topic string, msg_partition int, msg_offset bigint, payload string, "
        "broker_ts timestamp_ntz, reason string"),
    # Clients whose rows no load may store again.
    "erased_clients": ddl_schema("client_id bigint"),
    "messages_replayed": ddl_schema("topic string, msg_partition int, msg_offset bigint"),
}


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns by name, cast to their declared types."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def later_columns(df: DataFrame) -> list[str]:
    """The rows' columns that only some warehouses have."""
    return [name for name in LATER_COLUMNS.fieldNames() if name in df.columns]


def ts_literal(value) -> Column:
    """A zone-less timestamp literal (a bare datetime literal would be zoned)."""
    return F.lit(value.isoformat(sep=" ")).cast(TS)


def date_literal(value) -> Column:
    return F.lit(value.isoformat()).cast(T.DateType())
