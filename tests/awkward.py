"""A small synthetic marketplace dataset made up mostly of edge cases.

Values are drawn from short lists, producing duplicate keys, orphaned foreign keys and tied
timestamps. Each kind of key has one hot value that accounts for about a third of the rows.
"""

from __future__ import annotations

import datetime as dt
import random

from stallworks.sources.schemas import DOUBLE, INT, SOURCE_SCHEMAS, TEXT, TIME
from tests.support import utc_timestamp, delivery

NAN = float("nan")
AMOUNTS = [
    0.0,
    -0.0,
    0.01,
    9.99,
    10.0,
    10.0,
    25.5,
    25.5,
    120.0,
    4999.95,
    -3.5,
    NAN,
    None,
]
STATUSES = ["delivered"] * 4 + ["created"] * 3 + ["shipped", "canceled", "unavailable"]
STATUSES += ["DELIVERED", " shipped", "", None]
STATES = ["AA", "AA", "aa", " AA", "BB", "Cc", "", None]
CITIES = [
    "são luz",
    "SÃO LUZ",
    "são luz",
    "sao  luz.",
    "ÁGUAS d'ouro-sul",
    "x/y&z(2a)",
    "a\tb",
]
CITIES += ["--", "", None]
CATEGORIES = [
    "casa",
    "casa",
    "moda",
    "jogos",
    "livros",
    "sem_nome",
    "Casa",
    " moda",
    "",
    None,
]
COMMENTS = [
    "Bom, muito bom!",
    "ÓTIMO",
    "ótimo\nbom",
    "ruim_ruim 2x",
    "mau 😀 ruim",
    " ",
    None,
]
PLACES = [
    (-21.0, -47.0),
    (-21.1, -47.2),
    (-21.4, -47.0),
    (-5.0, -39.0),
    (0.0, 0.0),
    (90.0, 0.0),
]
PLACES += [(10.0, 179.9), (10.0, -179.9), (89.9, 180.0), (21.0, 133.0)]

# Valid and deliberately malformed CSV values, keyed by column type.
CELLS = {
    TEXT: ["k1", "k2", "k3", '"k1"', " k2 ", "", '""', '"a,b"']
    + ['"two\nlines"', '"say ""hi"""', "c\\"],
    INT: ["1", "2", "+3", "-4", '"5"', "", "4.0", " 2", "2147483648", "x", "٣"],
    DOUBLE: ["1.5", "20", ".5", "7.", "1e2", "-2", "NaN", "-Inf", ""]
    + ['"12,5"', "1d", "nan", "0x1p3"],
    TIME: [
        "2018-01-18 00:00:00",
        "2018-02-28 23:59:59",
        '"2016-02-29 12:00:00"',
        "",
        "2018-02-30 10:00:00",
        "2018-01-18",
        "2018-01-18T10:00:00Z",
        "2018-01-18 10:00:00.5",
        "2018-01-18 24:00:00",
        "2018-1-8 10:00:00",
    ],
}


def make_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    pick = rng.choice

    def make_key(
        prefix: str, cardinality: int, hot_fraction: float = 0.3
    ) -> str | None:
        draw = rng.random()
        if draw < 0.06:
            return pick([None, None, "", f"{prefix}1 ".upper()])
        return (
            f"{prefix}{0 if draw < 0.06 + hot_fraction else rng.randrange(cardinality)}"
        )

    def make_timestamp(base_time: dt.datetime | None = None) -> dt.datetime | None:
        if rng.random() < 0.1:
            return None
        start = base_time or utc_timestamp(
            pick(["2017-09-29", "2017-12-29", "2018-05-29", "2018-09-29"])
        )
        days = pick([-1, 0, 0, 1, 2, 3, 30])
        seconds = pick([0, 0, 1, 86399])
        return start + dt.timedelta(days, seconds)

    def make_order() -> tuple:
        purchased_at = make_timestamp()
        lifecycle_times = (make_timestamp(purchased_at) for _ in range(4))
        return (
            make_key("o", 70, hot_fraction=0.05),
            make_key("c", 50),
            pick(STATUSES),
            purchased_at,
            *lifecycle_times,
        )

    def make_address() -> tuple:
        return (make_key("0", 24), pick(CITIES), pick(STATES))

    def make_geolocation() -> tuple:
        zip_code, *city_and_state = make_address()
        lat, lng = PLACES[sum(map(ord, zip_code or "")) % len(PLACES)]
        lat += pick([0, 0, -0.01, -0.3])
        lat = pick([lat] * 6 + [NAN, -999.0, None])
        lng = pick([lng] * 8 + [NAN, 181.0])
        return (zip_code, lat, lng, *city_and_state)

    def make_item() -> tuple:
        ids = (
            make_key("o", 80),
            pick([1, 2, None]),
            make_key("p", 90, hot_fraction=0.15),
            make_key("s", 25),
        )
        return (*ids, make_timestamp(), pick(AMOUNTS), pick(AMOUNTS))

    def make_review() -> tuple:
        score = pick([1, 2, 3, 4, 5, 5, 0, 6, None])
        ids = (make_key("r", 60), make_key("o", 80))
        return (
            *ids,
            score,
            pick(COMMENTS),
            pick(COMMENTS),
            make_timestamp(),
            make_timestamp(),
        )

    def make_product() -> tuple:
        counts = [pick([0, 3, 50, -1, None]) for _ in range(3)]
        measurements = [pick(AMOUNTS) for _ in range(4)]
        return (
            make_key("p", 85, hot_fraction=0.02),
            pick(CATEGORIES),
            *counts,
            *measurements,
        )

    def make_payment() -> tuple:
        payment_types = ["voucher", "Voucher", "credit_card", None]
        return (
            make_key("o", 80),
            pick([1, None]),
            pick(payment_types),
            pick([0, 3, None]),
            pick(AMOUNTS),
        )

    def make_change(sequence_number: int) -> tuple:
        return (
            sequence_number,
            make_timestamp() or utc_timestamp("2018-01-01"),
            rng.random() < 0.15,
            *make_order(),
        )

    def add_duplicates(rows: list[tuple]) -> list[tuple]:
        rows += rng.choices(rows, k=len(rows) // 8)
        rng.shuffle(rows)
        return rows

    def make_rows(row_factory, count: int) -> list[tuple]:
        return add_duplicates([row_factory() for _ in range(count)])

    overlapping_seller_items = [
        (f"o{i}", 1, f"p{i % 7}", seller, None, 1.0, 0.0)
        for seller, indices in {
            "t1": range(4),
            "t2": range(4),
            "t3": range(1, 6),
        }.items()
        for i in indices
    ]
    return {
        "shop_orders": make_rows(make_order, 100),
        "order_items": make_rows(make_item, 600) + overlapping_seller_items,
        "order_payments": make_rows(make_payment, 150),
        "order_reviews": make_rows(make_review, 200),
        "customers": make_rows(
            lambda: (
                make_key("c", 55, hot_fraction=0.03),
                make_key("b", 20),
                *make_address(),
            ),
            70,
        ),
        "sellers": make_rows(
            lambda: (make_key("s", 22, hot_fraction=0.05), *make_address()), 30
        ),
        "products": make_rows(make_product, 110),
        "geolocation": make_rows(make_geolocation, 200),
        "category_translation": [
            ("casa", "home"),
            ("casa", "home"),
            ("moda", "fashion"),
            ("moda", "clothing"),
            ("jogos", "leisure"),
            ("livros", "leisure"),
            ("sem_nome", None),
            (None, "nothing"),
        ],
        "order_changes": add_duplicates([make_change(i) for i in range(300)]),
        "raw_csv": _make_edge_case_delivery(rng),
    }


def _make_edge_case_delivery(rng: random.Random) -> list[tuple]:
    def make_csv_records(table: str, count: int) -> list[str]:
        records = []
        for _ in range(count):
            cells = [
                rng.choice(CELLS[field.dataType]) for field in SOURCE_SCHEMAS[table]
            ]
            records.append(
                ",".join(rng.choice([cells] * 7 + [cells[:-1], [*cells, ""], []]))
            )
        return records

    files = {}
    for table, schema in SOURCE_SCHEMAS.items():
        if table != "geolocation":
            files[f"raw/{table}/a.csv"] = [
                ",".join(schema.names),
                *make_csv_records(table, 12),
            ]
    item_columns = SOURCE_SCHEMAS["order_items"].names
    headers = {
        "_hidden.csv": "﻿" + ",".join(f'"{name.upper()}"' for name in item_columns),
        "a b=[1]:%.csv": ",".join(reversed(item_columns)),
        "blank-header.csv": "",
        "extra.csv": ",".join([*item_columns, ""]),
        "padded.csv": ", ".join(item_columns),
        "deeper/b.csv": "x",
        "c.CSV": "x",
        "d.csv ": "x",
    }
    for name, header in headers.items():
        files[f"raw/order_items/{name}"] = [header, *make_csv_records("order_items", 6)]
    files["raw/sellers/only-header.csv"] = [
        "seller_id,seller_id,seller_city,seller_state"
    ]
    files |= dict.fromkeys(
        ["raw/refunds/a.csv", "raw/../out.csv", "old/raw/a.csv"], ["x", "é"]
    )
    headerless_rows = [("raw/shop_orders/b.csv", 7, "k9,k1,created")]
    return delivery(files) + headerless_rows
