"""Declared schemas and constraints of the twelve business tables.

Parquet enforces none of these rules, so they are kept here as data: the
integrity jobs, the ingest job and the append job all read the same
declarations instead of repeating them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

_TYPES = {
    "string": T.StringType(),
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "smallint": T.ShortType(),
    "boolean": T.BooleanType(),
    "date": T.DateType(),
    "timestamp_ntz": T.TimestampNTZType(),
}


def _type(name: str) -> T.DataType:
    if name.startswith("decimal("):
        p, s = name[len("decimal("):-1].split(",")
        return T.DecimalType(int(p), int(s))
    return _TYPES[name]


# Declared columns per table, in declared order.
COLUMNS: dict[str, list[tuple[str, str]]] = {
    "country": [("country_name", "string"), ("phone_code", "string")],
    "trainer": [
        ("trainer_id", "bigint"), ("first_name", "string"),
        ("last_name", "string"), ("presentation", "string"),
    ],
    "news": [
        ("news_id", "bigint"), ("trainer_id", "bigint"), ("title", "string"),
        ("text_news", "string"), ("date_news", "timestamp_ntz"), ("source", "string"),
    ],
    "client": [
        ("phone", "string"), ("trainer_id", "bigint"), ("country_name", "string"),
        ("first_name_client", "string"), ("last_name_client", "string"),
        ("age", "smallint"), ("gender", "string"), ("notes_client", "string"),
        ("goal", "string"),
    ],
    "review": [
        ("client_phone", "string"), ("rating", "decimal(4,2)"), ("text_review", "string"),
        ("photo_review", "string"), ("created_at", "timestamp_ntz"),
    ],
    "progress": [
        ("progress_id", "bigint"), ("client_phone", "string"),
        ("date_progress", "timestamp_ntz"), ("weight_client", "decimal(5,2)"),
        ("measurements_client", "string"),
    ],
    "schedule_trainer": [
        ("schedule_id", "bigint"), ("trainer_id", "bigint"), ("day", "date"),
        ("start_at", "timestamp_ntz"), ("finish_at", "timestamp_ntz"),
        ("location", "string"), ("is_available", "boolean"),
    ],
    "schedule_client": [
        ("slot_id", "bigint"), ("schedule_id", "bigint"),
        ("client_phone", "string"), ("status", "string"),
    ],
    "prepaid_package": [
        ("package_id", "bigint"), ("client_phone", "string"), ("number_sessions", "int"),
        ("price_package", "decimal(12,2)"), ("valid", "date"),
    ],
    "training_session": [
        ("session_id", "bigint"), ("slot_id", "bigint"), ("schedule_id", "bigint"),
        ("package_id", "bigint"), ("duration", "decimal(7,2)"),
        ("type_session", "string"), ("status", "string"),
    ],
    "discount": [
        ("discount_id", "bigint"), ("discount_type", "string"),
        ("discount_value", "decimal(5,2)"), ("valid_from", "date"), ("valid_to", "date"),
    ],
    "payment": [
        ("payment_id", "bigint"), ("client_phone", "string"), ("package_id", "bigint"),
        ("discount_id", "bigint"), ("date_payment", "timestamp_ntz"),
        ("method", "string"), ("status", "string"),
    ],
}

# Parents before children: the order in which tables may be loaded or checked.
TABLE_ORDER = [
    "country", "trainer", "news", "client", "review", "progress", "schedule_trainer",
    "schedule_client", "prepaid_package", "training_session", "discount", "payment",
]

PRIMARY_KEYS: dict[str, str] = {
    "country": "country_name",
    "trainer": "trainer_id",
    "news": "news_id",
    "client": "phone",
    "review": "client_phone",
    "progress": "progress_id",
    "schedule_trainer": "schedule_id",
    "schedule_client": "slot_id",
    "prepaid_package": "package_id",
    "training_session": "session_id",
    "discount": "discount_id",
    "payment": "payment_id",
}

# Secondary UNIQUE constraints: (table, columns).
UNIQUES: list[tuple[str, tuple[str, ...]]] = [
    ("country", ("phone_code",)),
    ("news", ("trainer_id", "title", "date_news")),
]

# Required (NOT NULL) columns besides primary keys.
NOT_NULLS: list[tuple[str, str]] = [
    ("country", "phone_code"),
    ("client", "age"),
    ("schedule_trainer", "trainer_id"),
    ("schedule_trainer", "day"),
    ("schedule_trainer", "start_at"),
    ("schedule_trainer", "finish_at"),
]


@dataclass(frozen=True)
class ForeignKey:
    """A declared reference from child.column to parent.parent_key and its delete rule."""

    child: str
    column: str
    parent: str
    parent_key: str
    on_delete: str = "restrict"  # restrict | cascade | set_null


FOREIGN_KEYS: list[ForeignKey] = [
    ForeignKey("news", "trainer_id", "trainer", "trainer_id"),
    ForeignKey("client", "trainer_id", "trainer", "trainer_id", "set_null"),
    ForeignKey("client", "country_name", "country", "country_name"),
    ForeignKey("review", "client_phone", "client", "phone"),
    ForeignKey("progress", "client_phone", "client", "phone"),
    ForeignKey("schedule_trainer", "trainer_id", "trainer", "trainer_id"),
    ForeignKey("schedule_client", "schedule_id", "schedule_trainer", "schedule_id", "cascade"),
    ForeignKey("schedule_client", "client_phone", "client", "phone"),
    ForeignKey("prepaid_package", "client_phone", "client", "phone"),
    ForeignKey("training_session", "slot_id", "schedule_client", "slot_id"),
    ForeignKey("training_session", "schedule_id", "schedule_trainer", "schedule_id"),
    ForeignKey("training_session", "package_id", "prepaid_package", "package_id"),
    ForeignKey("payment", "client_phone", "client", "phone"),
    ForeignKey("payment", "package_id", "prepaid_package", "package_id"),
    ForeignKey("payment", "discount_id", "discount", "discount_id"),
]

# Column defaults, applied only when an incoming batch omits the column.
DEFAULTS: dict[str, dict[str, object]] = {
    "schedule_trainer": {"is_available": True},
    "schedule_client": {"status": "Pending"},
    "training_session": {"status": "Planned"},
}


def struct_type(table: str) -> T.StructType:
    """The declared Spark schema of a table; only the primary key is non-nullable."""
    key = PRIMARY_KEYS[table]
    return T.StructType([
        T.StructField(name, _type(type_name), name != key)
        for name, type_name in COLUMNS[table]
    ])


def column_type(table: str, column: str) -> T.DataType:
    """The declared Spark type of one column."""
    return _type(dict(COLUMNS[table])[column])
