"""Schema definitions for the rental database: columns, constraints, defaults and keys."""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

# Allowed ratings and special features, listed in sort order.
RATINGS = ("G", "PG", "PG-13", "R", "NC-17")
FEATURES = ("Trailers", "Commentaries", "Deleted Scenes", "Behind the Scenes")

ID = "bigint"
TIMESTAMP_TYPE = "timestamp_ntz"

# Sentinel for columns that default to the write timestamp.
NOW = object()


@dataclass(frozen=True)
class Field:
    """A column definition and its constraints.

    ``domain`` lists the allowed values, or the allowed elements for an array column.
    ``in_lines`` is false for a column that load lines can't set.
    """

    name: str
    type: str
    nullable: bool = False
    default: object = None
    max_length: int | None = None
    low: int | Decimal | None = None
    high: int | Decimal | None = None
    domain: tuple[str, ...] = ()
    in_lines: bool = True


@dataclass(frozen=True)
class Table:
    """A table's columns and keys. ``mirrors`` names the source table from which it replicates a subset of columns."""

    name: str
    fields: tuple[Field, ...]
    primary_key: tuple[str, ...] = ()
    unique_key: tuple[str, ...] = ()
    mirrors: str | None = None

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def line_fields(self) -> list[Field]:
        """The fields that a load line can set, in the order used when it omits column names."""
        return [field for field in self.fields if field.in_lines]

    @property
    def unique_keys(self) -> list[tuple[str, ...]]:
        """The primary key and the unique key, where defined."""
        return [key for key in (self.primary_key, self.unique_key) if key]

    @property
    def id_column(self) -> str:
        """The primary key column. Requires a single-column primary key."""
        (column,) = self.primary_key
        return column

    @property
    def ddl(self) -> str:
        """The schema as a DDL string for Spark readers."""
        return ", ".join(f"`{field.name}` {field.type}" for field in self.fields)


@dataclass(frozen=True)
class ForeignKey:
    """A foreign key constraint: ``child.column`` must be null or exist in ``parent.parent_column``.

    Updates to the parent key always cascade. ``on_delete`` is "restrict" or "set null".
    """

    child: str
    column: str
    parent: str
    parent_column: str
    on_delete: str = "restrict"


def _id(name: str, nullable: bool = False) -> Field:
    return Field(name, ID, nullable, low=1)


def _text_field(
    name: str, max_length: int | None = None, nullable: bool = False
) -> Field:
    return Field(name, "string", nullable, max_length=max_length)


def _money_field(
    name: str, precision: int, default: Decimal | None = None, nullable: bool = False
) -> Field:
    max_value = Decimal(10**precision - 1).scaleb(-2)
    return Field(
        name,
        f"decimal({precision},2)",
        nullable,
        default,
        low=-max_value,
        high=max_value,
    )


def _last_update_field(nullable: bool = False) -> Field:
    return Field("last_update", TIMESTAMP_TYPE, nullable, NOW)


def _film_image_fields(prefix: str) -> tuple[Field, ...]:
    return (
        _id(f"{prefix}_film_id", nullable=True),
        _text_field(f"{prefix}_title", nullable=True),
        _text_field(f"{prefix}_description", nullable=True),
        _money_field(f"{prefix}_rental_rate", 4, nullable=True),
    )


ACTOR = Table(
    "actor",
    (
        _id("actor_id"),
        _text_field("first_name", 45),
        _text_field("last_name", 45),
        _last_update_field(),
    ),
    primary_key=("actor_id",),
)

ADDRESS = Table(
    "address",
    (
        _id("address_id"),
        _text_field("address", 50),
        _text_field("address2", 50, nullable=True),
        _text_field("district", 20),
        _text_field("city", 50, nullable=True),
        _text_field("country", 50, nullable=True),
        _text_field("postal_code", 10, nullable=True),
        _text_field("phone", 20),
        Field("location", "struct<x:double,y:double>"),
        _last_update_field(),
    ),
    primary_key=("address_id",),
)

FILM = Table(
    "film",
    (
        _id("film_id"),
        _text_field("title", 128),
        _text_field("description", nullable=True),
        Field("release_year", "int", nullable=True, low=1901, high=2155),
        _text_field("language_name", 20, nullable=True),
        _text_field("original_language_name", 20, nullable=True),
        Field("rental_duration", "int", default=3, low=0, high=255),
        _money_field("rental_rate", 4, Decimal("4.99")),
        Field("length", "int", nullable=True, low=0, high=65535),
        _money_field("replacement_cost", 5, Decimal("19.99")),
        Field("rating", "string", nullable=True, default="G", domain=RATINGS),
        Field("special_features", "array<string>", nullable=True, domain=FEATURES),
        _last_update_field(),
        Field("categories", "array<string>", nullable=True, in_lines=False),
    ),
    primary_key=("film_id",),
)

FILM_ACTOR = Table(
    "film_actor",
    (_id("actor_id"), _id("film_id"), _last_update_field()),
    primary_key=("actor_id", "film_id"),
)

FILM_TEXT = Table(
    "film_text",
    (
        _id("film_id"),
        _text_field("title", 255),
        _text_field("description", nullable=True),
    ),
    primary_key=("film_id",),
    mirrors="film",
)

INVENTORY = Table(
    "inventory",
    (_id("inventory_id"), _id("film_id"), _id("store_id"), _last_update_field()),
    primary_key=("inventory_id",),
)

PAYMENT = Table(
    "payment",
    (
        _id("payment_id"),
        _id("customer_id"),
        _id("staff_id"),
        _id("rental_id", nullable=True),
        _money_field("amount", 5),
        Field("payment_date", TIMESTAMP_TYPE),
        _last_update_field(nullable=True),
    ),
    primary_key=("payment_id",),
)

RENTAL = Table(
    "rental",
    (
        _id("rental_id"),
        Field("rental_date", TIMESTAMP_TYPE),
        _id("inventory_id"),
        _id("customer_id"),
        Field("return_date", TIMESTAMP_TYPE, nullable=True),
        _id("staff_id"),
        _last_update_field(),
    ),
    primary_key=("rental_id",),
    unique_key=("rental_date", "inventory_id", "customer_id"),
)

RENTER = Table(
    "renter",
    (
        _id("customer_id"),
        _id("store_id"),
        _text_field("first_name", 45),
        _text_field("last_name", 45),
        _text_field("email", 50, nullable=True),
        _id("address_id"),
        Field("active", "boolean", default=True),
        Field("create_date", TIMESTAMP_TYPE),
        _last_update_field(nullable=True),
    ),
    primary_key=("customer_id",),
)

STAFF = Table(
    "staff",
    (
        _id("staff_id"),
        _text_field("first_name", 45),
        _text_field("last_name", 45),
        _id("address_id"),
        Field("picture", "binary", nullable=True),
        _text_field("email", 50, nullable=True),
        _id("store_id"),
        Field("active", "boolean", default=True),
        _text_field("username", 16),
        _text_field("password", 40, nullable=True),
        _last_update_field(),
        _id("managed_store_id", nullable=True),
        _id("managed_address_id", nullable=True),
    ),
    primary_key=("staff_id",),
    unique_key=("managed_store_id",),
)

FILM_CHANGE = Table(
    "film_change",
    (
        Field("seq", ID),
        _text_field("op"),
        Field("changed_at", TIMESTAMP_TYPE),
        *_film_image_fields("old"),
        *_film_image_fields("new"),
    ),
)

LOAD_ROW = Table(
    "load_row",
    (
        Field("line_no", ID),
        _text_field("target_table"),
        Field("column_names", "array<string>", nullable=True),
        Field("field_values", "array<string>"),
        Field("received_at", TIMESTAMP_TYPE),
    ),
)

INDEX_CATALOG = Table(
    "index_catalog",
    (
        _text_field("table_schema"),
        _text_field("table_name"),
        _text_field("table_type"),
        _text_field("index_name", nullable=True),
        Field("seq_in_index", "int", nullable=True),
        _text_field("column_name", nullable=True),
    ),
)

ORDERS = Table(
    "orders",
    (
        Field("o_orderkey", ID),
        Field("o_custkey", ID, nullable=True),
        _text_field("o_orderstatus", nullable=True),
        Field("o_totalprice", "double", nullable=True),
        Field("o_orderdate", TIMESTAMP_TYPE, nullable=True),
        _text_field("o_orderpriority", nullable=True),
    ),
    primary_key=("o_orderkey",),
)

# The tables in a database export, and the subset that load lines can insert into (parent tables first).
EXPORTED_TABLES = (
    ACTOR,
    ADDRESS,
    FILM,
    FILM_ACTOR,
    INVENTORY,
    PAYMENT,
    RENTAL,
    RENTER,
    STAFF,
)
LOADABLE_TABLES = (FILM, RENTER, RENTAL, PAYMENT)

TABLES = {
    table.name: table
    for table in (
        *EXPORTED_TABLES,
        FILM_TEXT,
        FILM_CHANGE,
        LOAD_ROW,
        INDEX_CATALOG,
        ORDERS,
    )
}

# A store is represented by its manager's staff row, so store foreign keys reference staff.managed_store_id.
FOREIGN_KEYS = (
    ForeignKey("film_actor", "actor_id", "actor", "actor_id"),
    ForeignKey("film_actor", "film_id", "film", "film_id"),
    ForeignKey("inventory", "film_id", "film", "film_id"),
    ForeignKey("inventory", "store_id", "staff", "managed_store_id"),
    ForeignKey("renter", "store_id", "staff", "managed_store_id"),
    ForeignKey("renter", "address_id", "address", "address_id"),
    ForeignKey("staff", "store_id", "staff", "managed_store_id"),
    ForeignKey("staff", "address_id", "address", "address_id"),
    ForeignKey("staff", "managed_address_id", "address", "address_id"),
    ForeignKey("rental", "inventory_id", "inventory", "inventory_id"),
    ForeignKey("rental", "customer_id", "renter", "customer_id"),
    ForeignKey("rental", "staff_id", "staff", "staff_id"),
    ForeignKey("payment", "customer_id", "renter", "customer_id"),
    ForeignKey("payment", "staff_id", "staff", "staff_id"),
    ForeignKey("payment", "rental_id", "rental", "rental_id", on_delete="set null"),
)


def foreign_keys_from(child: str) -> list[ForeignKey]:
    """Return the foreign keys defined on a table."""
    return [key for key in FOREIGN_KEYS if key.child == child]


def foreign_keys_to(parent: str) -> list[ForeignKey]:
    """Return the foreign keys that reference a table."""
    return [key for key in FOREIGN_KEYS if key.parent == parent]


def get_mirror_tables(source_table: str) -> list[Table]:
    """Return the tables that replicate columns from ``source_table``."""
    return [table for table in TABLES.values() if table.mirrors == source_table]
