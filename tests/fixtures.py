"""A small hand-checked warehouse: four clients, two merchants, ten payments.

The rows are made up for the tests; each payment exercises one rule (window
edges, rates, unknown and NULL currency, a third status, an all-declined
group, a future date).
"""

from __future__ import annotations

import tempfile
from datetime import date, datetime
from decimal import Decimal

from tallystar import schemas

CITY_A, CITY_B = "Казань", "Москва"
CAFE, PHARMACY = "Кафе", "Аптеки"
EXPORTED = datetime(2026, 9, 1, 3, 0)

CLIENTS = [
    (1, "Клиент 1", CITY_A, "mass", date(2020, 1, 1), EXPORTED),
    (2, "Клиент 2", CITY_B, "vip", date(2022, 6, 15), EXPORTED),
    (3, "Клиент 3", CITY_A, "premium", date(2024, 12, 5), EXPORTED),
    (4, "Клиент 4", CITY_B, "mass", date(2021, 3, 9), EXPORTED),
]
MERCHANTS = [(1, "Магазин 1", CAFE), (2, "Магазин 2", PHARMACY)]


def _tx(tx_id, client, merchant, amount, currency, status, ts):
    loaded = datetime(ts.year, ts.month, ts.day, ts.hour, ts.minute) if ts else None
    return (tx_id, client, merchant, Decimal(amount) if amount is not None else None, currency,
            status, ts, min(loaded, datetime(2026, 10, 11, 1)) if loaded else datetime(2026, 10, 11))


PAYMENTS = [
    _tx(1, 1, 1, "100.00", "RUB", "success", datetime(2026, 9, 30, 23, 59, 59)),
    _tx(2, 1, 1, "10.01", "USD", "success", datetime(2026, 10, 2, 23, 59, 59)),
    _tx(3, 1, 1, "10.00", "RUB", "success", datetime(2026, 10, 3, 0, 0, 0)),
    _tx(4, 1, 1, "10.01", "RUB", "success", datetime(2026, 10, 3, 12, 0, 0, 900000)),
    _tx(5, 1, 1, "50.00", "EUR", "declined", datetime(2026, 10, 3, 18, 0, 0)),
    _tx(6, 2, 2, "20.50", "EUR", "success", datetime(2026, 10, 10, 9, 0, 0)),
    _tx(7, 2, 2, "30.00", "GBP", "success", datetime(2026, 10, 10, 10, 0, 0)),
    _tx(8, 2, 2, "40.00", "RUB", "pending", datetime(2026, 10, 10, 11, 0, 0)),
    _tx(9, 4, 1, "99.99", "USD", "declined", datetime(2026, 10, 10, 12, 0, 0)),
    _tx(10, 2, 1, "15.00", None, "success", datetime(2026, 10, 11, 0, 5, 0)),
]


def write_inputs(spark, payments=PAYMENTS, clients=CLIENTS, merchants=MERCHANTS) -> str:
    """Write the three inputs as Parquet into a fresh folder; returns it."""
    folder = tempfile.mkdtemp(prefix="tallystar-golden-")
    spark.createDataFrame(payments, schemas.TRANSACTIONS_RAW).coalesce(1) \
        .write.parquet(f"{folder}/transactions_raw.parquet")
    spark.createDataFrame(clients, schemas.CLIENT_EXPORT).coalesce(1) \
        .write.parquet(f"{folder}/client_export.parquet")
    spark.createDataFrame(merchants, schemas.MERCHANT_EXPORT).coalesce(1) \
        .write.parquet(f"{folder}/merchant_export.parquet")
    return folder
