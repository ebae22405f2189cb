"""Small hand-made raw tables with the awkward cases the models must handle.

All rows are made up for the tests: mixed-case codes, a sub-cent and a
negative amount, an orphan transaction, NULL ids and users, a physical card
on a cancelled status, and a signup one second before midnight.
"""

from __future__ import annotations

import datetime as dt

from ledgerlens.sources.raw import RawTables
from ledgerlens.sources.schemas import APP_EVENTS_SCHEMA, CARDS_SCHEMA, TRANSACTIONS_SCHEMA, USERS_SCHEMA

AS_OF = dt.date(2024, 3, 31)


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


USERS = [
    ("u1", ts("2024-01-10T00:00:00"), "DE", "iOS", "Verified", "FREE", "u1@example.com", "25-34"),
    ("u2", ts("2024-01-31T23:59:59"), "DE", "android", "verified", "free", "u2@example.com", "18-24"),
    ("u3", ts("2024-01-15T00:00:00"), "DE", "ios", "verified", "free", "u3@example.com", "45+"),
    ("u4", ts("2024-01-20T00:00:00"), "DE", "ios", "pending", "free", "u4@example.com", "35-44"),
    ("u5", ts("2024-02-01T00:00:00"), "FR", "android", "verified", "metal", "u5@example.com", "25-34"),
    (None, ts("2024-02-01T00:00:00"), "FR", "ios", "verified", "free", "none@example.com", "25-34"),
]

TRANSACTIONS = [
    ("t1", "u1", ts("2024-01-11T09:00:00"), 10.00, "eur", "Payment", "Groceries", "Completed", "AT"),
    ("t2", "u1", ts("2024-01-11T18:00:00"), 20.50, "EUR", "transfer", None, "completed", "DE"),
    ("t3", "u1", ts("2024-02-09T00:00:00"), 99.00, "EUR", "atm", None, "failed", "DE"),
    ("t4", "u2", ts("2024-03-01T00:00:00"), 5.00, "EUR", "payment", "travel", "completed", "DE"),
    ("t5", "u5", ts("2024-03-02T00:00:00"), 0.004, "EUR", "payment", "other", "completed", "FR"),
    ("t6", "u5", ts("2024-02-02T00:00:00"), -3.00, "EUR", "payment", "other", "completed", "FR"),
    ("t7", "u9", ts("2024-02-05T00:00:00"), 7.00, "EUR", "transfer", None, "completed", "DE"),
    ("t8", None, ts("2024-02-05T00:00:00"), 1.00, "EUR", "transfer", None, "completed", "DE"),
    (None, "u3", ts("2024-01-16T00:00:00"), 8.00, "EUR", "transfer", None, "completed", "DE"),
]

EVENTS = [
    ("e1", "u1", ts("2024-01-11T08:00:00"), "APP_OPEN", "iOS"),
    ("e2", "u1", ts("2024-01-11T08:05:00"), "card_activated", "ios"),
    ("e3", "u1", ts("2024-01-11T18:00:00"), "first_transfer", "ios"),
    ("e4", "u1", ts("2024-01-17T00:00:00"), "first_transfer", "ios"),
    ("e5", "u2", ts("2024-02-01T00:00:01"), "app_open", "android"),
    ("e6", "u4", ts("2024-01-21T00:00:00"), "card_activated", "ios"),
    ("e7", "u4", ts("2024-01-24T00:00:00"), "first_transfer", "ios"),
    ("e8", None, ts("2024-02-05T00:00:00"), "app_open", "ios"),
]

CARDS = [
    ("c1", "u1", ts("2024-01-10T00:00:00"), "virtual", "active", "free"),
    ("c2", "u5", ts("2024-02-01T00:00:00"), "virtual", "active", "metal"),
    ("c3", "u5", ts("2024-02-03T00:00:00"), "Physical", "Cancelled", "metal"),
]


def edge_tables(spark, users=USERS, transactions=TRANSACTIONS, events=EVENTS, cards=CARDS) -> RawTables:
    return RawTables(
        users=spark.createDataFrame(users, USERS_SCHEMA),
        transactions=spark.createDataFrame(transactions, TRANSACTIONS_SCHEMA),
        events=spark.createDataFrame(events, APP_EVENTS_SCHEMA),
        cards=spark.createDataFrame(cards, CARDS_SCHEMA),
    )
