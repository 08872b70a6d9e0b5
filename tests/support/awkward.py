"""Generate a small export of edge cases that still satisfies the declared key constraints.

Values are drawn from short lists, so ties, duplicates, orphaned rows and boundary cases are common. Foreign
keys are skewed: about a third of the references to each entity use ID 1. All names and malformed strings are
synthetic test data.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from decimal import Decimal
from random import Random

from rentframe.schema import FEATURES, LOADABLE_TABLES, RATINGS, TIMESTAMP_TYPE, Field

FIRST_NAMES = [
    "JO",
    "jo",
    "Jö",
    "JO ",
    " jo",
    "Jane",
    "JANE",
    "ÉLU VAR",
    "élu-var",
    "Жан",
    "",
    "Joël",
]
LAST_NAMES = [
    "DAY",
    "day",
    "Dáy",
    "Dáy",
    "DAY ",
    "D'AY",
    "D-AY",
    "De Luca",
    "DÉ LUCA",
    "Ito",
    "港",
    "",
    "Dunn",
]
TITLES = [
    "CARPET",
    "Petal 2",
    "PÉT",
    "apple",
    "Äpple",
    "APPLE",
    "APPLE PIE",
    "APPLE2",
    "Zed",
    "zed ",
    "10 LANTERN",
    "",
]
DESCRIPTIONS = [
    None,
    "",
    "lantern-lit Harbor, HARBOR\nlanterns",
    "Lantern-lit harbor, harbor\nLANTERNS",
    "café cafe CAFÉ violin_violin",
    "cafe cafe cafe violin_violin",
    "winter's courier: secret 1999",
    "... winter",
]
CATEGORIES = [
    "Action",
    "ACTION",
    "Actión",
    "Action ",
    "eSports",
    "Fable",
    "Vérité",
    "Space Opera",
    "Space",
    None,
]
CITIES = [None, "", "Ab", "é", "ÉLAN ", "Жук", "Elan"]
COUNTRIES = [
    None,
    "MÉXICO",
    "Canada ",
    "Velmora",
    "velmora",
    "Île",
    "Ostrevia",
    "Zuhrane",
]
COORDINATES = [
    None,
    float("nan"),
    float("inf"),
    -0.0,
    0.0,
    0.0,
    1.0,
    -1.0,
    1.5,
    -1.5,
    2.0,
    -2.0,
    3.5,
    4.0,
    1e18,
    1e30,
]
AMOUNTS = [
    Decimal(text)
    for text in (
        "0",
        "0.01",
        "2.99",
        "2.99",
        "-2.99",
        "5",
        "5",
        "9.99",
        "999.99",
        "-999.99",
    )
]
RATES = [Decimal(text) for text in ("0", "0.99", "2.99", "2.99", "4.99", "99.99", "-1")]
COSTS = [
    Decimal(text)
    for text in ("0.03", "-0.03", "5.97", "17.94", "19.99", "999.99", "-999.99")
]

# Default job cutoffs, period boundaries, and a time that falls in New York's daylight saving gap.
TIMESTAMPS = [
    datetime.fromisoformat(text)
    for text in (
        "2020-01-01",
        "2023-01-01",
        "2023-07-01",
        "2024-02-01",
        "2024-03-01",
        "2024-03-10 02:30",
        "2024-07-01",
        "2024-08-01",
        "2024-10-01",
        "2024-12-04",
        "2025-01-01",
    )
]
ONE_MICROSECOND = timedelta(microseconds=1)
TIME_OFFSETS = [
    timedelta(0),
    timedelta(0),
    ONE_MICROSECOND,
    -ONE_MICROSECOND,
    timedelta(1),
    timedelta(1) + ONE_MICROSECOND,
    timedelta(-3),
    timedelta(9.5),
]

VALID_TEXTS_BY_TYPE = {
    "int": ["0", "007", "255"],
    "boolean": ["0", "1"],
    "decimal": ["1", "-0.5", "99.99", "000000000000000002.99"],
    TIMESTAMP_TYPE: [
        "2024-07-01 00:00:00",
        "2024-7-1 00:00:00",
        "2024-03-10 02:30:00",
        "1000-01-01 23:59:59",
    ],
    "string": ["JO", "jo", "", "𝄞" * 20],
    "array<string>": ["", "Trailers", "Deleted Scenes,Trailers,Trailers"],
    "release_year": ["1901", "2155"],
    "rating": list(RATINGS),
}
MALFORMED_NUMERIC_STRINGS = [
    None,
    None,
    "",
    " 1",
    "1\n",
    "+1",
    "-0",
    "-1",
    "1.",
    ".5",
    "1.005",
    "1e2",
    "١",
    "100",
    "256",
    "1000",
    "65536",
    "9" * 19,
    "true",
    "g",
    "Trailers,",
    "trailers",
    "é" * 46,
    "𝄞" * 129,
    "2023-02-29 00:00:00",
    "2024-01-01 24:00:00",
    "2024-01-01 1:00:00",
    "2024-01-01 00:00:60",
    "0999-01-01 00:00:00",
    "2024-01-01",
    "2024-01-01 00:00:00.0",
]
MALFORMED_COLUMNS_AND_VALUES = [
    ([], []),
    ([None], ["1"]),
    (["categories"], ["x"]),
    (["title", "title"], ["a", "b"]),
]


class EdgeCaseExport(Random):
    """Generates rows for every table, deterministically for a given seed."""

    SIZES = {
        "actor": 30,
        "address": 40,
        "film": 40,
        "inventory": 70,
        "customer": 60,
        "staff": 14,
        "store": 5,
        "rental": 500,
        "payment": 600,
    }

    def tables(self) -> dict[str, list[dict]]:
        actor_film_pairs = {(self.link("actor"), self.link("film")) for _ in range(130)}
        rentals = [self.rental(key) for key in self.ids("rental")]
        # Customer 5 has exactly twenty rentals, and customer 6 has none.
        for rental in rentals:
            rental["customer_id"] = (
                1 if rental["customer_id"] in (5, 6) else rental["customer_id"]
            )
        for rental in rentals[-20:]:
            rental["customer_id"] = 5
        # Store 7 has three never-rented copies of film 2. Stores 8-10 each have one copy, which is rented out.
        extra_inventory = [
            {"inventory_id": key, "film_id": 2, "store_id": store_id}
            for key, store_id in enumerate([7, 7, 7, 8, 9, 10], 900)
        ]
        for rental, item in zip(rentals[-3:], extra_inventory[3:]):
            rental |= {"inventory_id": item["inventory_id"], "return_date": None}
        # Of those stores, only 9 and 10 exist, defined by their manager rows.
        extra_managers = [
            {"staff_id": 900 + key, "managed_store_id": key, "managed_address_id": 1}
            for key in (9, 10)
        ]
        return {
            "actor": [{"actor_id": key, **self.person()} for key in self.ids("actor")],
            "address": [self.address(key) for key in self.ids("address")],
            "film": [self.film(key) for key in self.ids("film")],
            "film_actor": [
                {"actor_id": actor_id, "film_id": film_id}
                for actor_id, film_id in sorted(actor_film_pairs)
            ],
            "inventory": [self.copy(key) for key in self.ids("inventory")]
            + extra_inventory,
            "renter": [self.renter(key) for key in self.ids("customer")],
            "staff": [self.employee(key) for key in self.ids("staff")] + extra_managers,
            "rental": rentals,
            "payment": self.payments(rentals),
            "film_change": self.redelivered(
                [self.change(seq) for seq in range(-50, 400, 3)]
            ),
            "load_row": self.redelivered([self.line(number) for number in range(500)]),
            "index_catalog": self.catalog(),
            "orders": [self.order(key) for key in range(150)],
        }

    def ids(self, entity: str) -> list[int]:
        """Return an entity's IDs, starting at -1 and skipping every seventh value."""
        return [key for key in range(-1, self.SIZES[entity]) if key % 7 != 3]

    def link(self, entity: str) -> int:
        return 1 if self.random() < 1 / 3 else self.randrange(-1, self.SIZES[entity])

    def links(self, *entities: str) -> dict:
        return {f"{entity}_id": self.link(entity) for entity in entities}

    def maybe(self, value: object, null_probability: float = 0.2) -> object:
        return None if self.random() < null_probability else value

    def moment(self) -> datetime:
        return self.choice(TIMESTAMPS) + self.choice(TIME_OFFSETS)

    def several(self, values: list) -> list | None:
        return self.maybe(self.choices(values, k=self.choice([0, 1, 1, 1, 2, 3])), 0.1)

    def redelivered(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.choices(rows, k=20) + rows[5:6] * (len(rows) // 2)
        return self.sample(rows, len(rows))

    def person(self) -> dict:
        return {
            "first_name": self.choice(FIRST_NAMES),
            "last_name": self.choice(LAST_NAMES),
        }

    def address(self, key: int) -> dict:
        return {
            "address_id": key,
            "city": self.choice(CITIES),
            "country": self.choice(COUNTRIES),
            "postal_code": self.maybe("007"),
            "phone": f"000 {key}",
            "location": {"x": self.choice(COORDINATES), "y": self.choice(COORDINATES)},
        }

    def film(self, key: int) -> dict:
        return {
            "film_id": key,
            "title": self.choice(TITLES),
            "description": self.choice(DESCRIPTIONS),
            "release_year": self.choice([None, 1800, 1999, 2000]),
            "language_name": [None, "Mirish", "mirish", "Zelan"][key % 4],
            "original_language_name": [None, None, "Zelan", "Abrian", ""][key % 5],
            "rental_duration": self.choice([-1, 0, 1, 3, 3, 9, 2**31 - 1]),
            "rental_rate": self.choice(RATES),
            "length": self.choice([None, -4, 120, 121, 2**31 - 1]),
            "replacement_cost": self.choice(COSTS),
            "rating": self.choice([*RATINGS, None, "g", "X"]),
            "special_features": self.several([*FEATURES, None, "trailers"]),
            "categories": self.several(CATEGORIES),
        }

    def copy(self, key: int) -> dict:
        return {"inventory_id": key, **self.links("film", "store")}

    def renter(self, key: int) -> dict:
        email = self.choice(["e{}@post.example", "É{}@POST.example ", "  ", ""]).format(
            self.randrange(15)
        )
        return {
            "customer_id": key,
            **self.links("store", "address"),
            "first_name": self.choice(FIRST_NAMES[:7]),
            "last_name": self.choice(LAST_NAMES),
            "email": self.maybe(email),
            "active": self.random() < 0.7,
            "create_date": self.choice(TIMESTAMPS[:2]) + self.choice(TIME_OFFSETS),
            "last_update": self.maybe(self.moment()),
        }

    def employee(self, key: int) -> dict:
        return {
            "staff_id": key,
            **self.person(),
            **self.links("store", "address"),
            "managed_store_id": self.maybe(self.link("store")),
            "managed_address_id": self.maybe(
                self.randrange(self.SIZES["address"]), 0.1
            ),
        }

    def rental(self, key: int) -> dict:
        rental_date = self.moment()
        return {
            "rental_id": key,
            **self.links("inventory", "customer", "staff"),
            "rental_date": rental_date,
            "return_date": self.maybe(rental_date + self.choice(TIME_OFFSETS), 0.1),
        }

    def payments(self, rentals: list[dict]) -> list[dict]:
        rental_dates = {
            rental["rental_id"]: rental["rental_date"] for rental in rentals
        }
        rows = []
        for key in self.ids("payment"):
            rental_id = self.maybe(self.link("rental"))
            payment = {
                **self.links("customer", "staff"),
                "rental_id": rental_id,
                "amount": self.choice(AMOUNTS),
                "payment_date": rental_dates.get(rental_id, self.moment())
                + self.choice(TIME_OFFSETS),
            }
            if rows and self.random() < 0.2:
                payment = rows[-1] | {
                    "amount": rows[-1]["amount"] * self.choice([1, 1, 1, -1])
                }
            rows.append(
                payment | {"payment_id": key, "last_update": self.maybe(self.moment())}
            )
        return rows

    def change(self, seq: int) -> dict:
        def make_row_image() -> dict:
            key = self.maybe(self.link("film"), 0.05)
            rate = self.maybe(self.choice(RATES), 0.1)
            title = self.maybe(self.choice(TITLES), 0.1)
            description = self.choice(DESCRIPTIONS)
            return {
                "film_id": key,
                "title": title,
                "description": description,
                "rental_rate": rate,
            }

        old_image = make_row_image()
        replacements = make_row_image()
        new_image = {
            name: replacements[name] if self.random() < 0.3 else value
            for name, value in old_image.items()
        }
        return {
            "seq": seq,
            "op": self.choice(
                ["update"] * 12 + ["insert", "insert", "delete", "UPDATE"]
            ),
            "changed_at": self.moment(),
            **{f"old_{name}": value for name, value in old_image.items()},
            **{f"new_{name}": value for name, value in new_image.items()},
        }

    def line(self, number: int) -> dict:
        table = self.choice(LOADABLE_TABLES)
        fields, column_names = table.line_fields, None
        if self.random() < 0.7:
            optional_fields = [
                field
                for field in fields
                if field.nullable or field.default or field is fields[0]
            ]
            fields = [
                field
                for field in fields
                if self.random() > (0.4 if field in optional_fields else 0.01)
            ]
            self.shuffle(fields)
            column_names = [field.name for field in fields]
        values = [self.text(field, field.name == table.id_column) for field in fields]
        if self.random() < 0.05:
            column_names, values = self.choice(
                [(column_names, values[1:]), *MALFORMED_COLUMNS_AND_VALUES]
            )
        target_table = (
            table.name if self.random() < 0.97 else self.choice(["Film", "", "staff"])
        )
        return {
            "line_no": number,
            "target_table": target_table,
            "column_names": column_names,
            "field_values": values,
            "received_at": self.moment(),
        }

    def text(self, field: Field, is_primary_key: bool) -> str | None:
        if self.random() < 0.05:
            return self.choice(MALFORMED_NUMERIC_STRINGS)
        if field.type == "bigint":
            entity = field.name.removesuffix("_id")
            # IDs just above the stored maximum collide with each other and with IDs generated during a load.
            near_max_id = is_primary_key or (
                entity in ("customer", "rental") and self.random() < 0.3
            )
            if near_max_id:
                return str(self.SIZES[entity] + self.randrange(-3, 25))
            return str(self.choice([1, 1, 2, self.link(entity)]))
        return self.choice(
            VALID_TEXTS_BY_TYPE.get(field.name)
            or VALID_TEXTS_BY_TYPE[field.type.partition("(")[0]]
        )

    def catalog(self) -> list[dict]:
        rows = {}
        for _ in range(150):
            index = self.choice([None, "PRIMARY", "by_%s", "BY_%S"])
            schema = self.choice(["head_office", "Head_Office", "branch"])
            table = self.choice(["shelf", "Shelf", "till"])
            position = self.maybe(self.randrange(1, 5), 0.1) if index else None
            rows[
                schema,
                table if index else f"{table}_{self.randrange(3)}",
                index,
                position,
            ] = self.maybe("code")
        rows |= {
            ("branch", "wide", "all", position): f"c{position}"
            for position in range(1, 50)
        }
        return [
            {
                "table_schema": schema,
                "table_name": table,
                "table_type": self.choice(["BASE TABLE", "VIEW"]),
                "index_name": index,
                "seq_in_index": position,
                "column_name": column,
            }
            for (schema, table, index, position), column in rows.items()
        ]

    def order(self, key: int) -> dict:
        return {
            "o_orderkey": key,
            "o_custkey": self.maybe(self.randrange(12)),
            "o_totalprice": self.choice(
                [None, float("nan"), float("-inf"), -100.0, 2500.0, 2500.0, 5000.0]
            ),
            "o_orderdate": self.maybe(
                self.choice([datetime(2001, 6, 3), datetime(2001, 7, 1)])
                + self.choice(TIME_OFFSETS)
            ),
        }
