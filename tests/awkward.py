"""Synthetic extracts that concentrate on edge cases: all names, addresses and numbers are fictitious.

Values are drawn from small pools, so ties, nulls, duplicates and boundary values are common. Ids include
zero and negative values, and foreign keys are skewed: one hot key per entity gets about a third of the rows.
"""

import random
from datetime import datetime, timedelta
from decimal import Decimal

MICROSECOND = timedelta(microseconds=1)

# The calendar bounds, the run times, DST transitions in New York, a leap day and a holiday.
BOUNDARY_TIMES = [
    datetime(2024, 1, 1),
    datetime(2024, 2, 29, 12),
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 7, 20),
    datetime(2024, 11, 3, 1, 30),
    datetime(2025, 1, 1),
    datetime(2025, 4, 1),
    datetime(2025, 6, 1),
    datetime(2025, 7, 1),
    datetime(2029, 1, 2),
]
OUTLIER_TIMES = [datetime(1, 1, 3), datetime(1970, 1, 1), datetime(9999, 12, 31)]
TIMES = [
    boundary + shift
    for boundary in BOUNDARY_TIMES
    for shift in (-MICROSECOND, timedelta(), MICROSECOND)
] + OUTLIER_TIMES
DELAYS = [
    timedelta(hours=hours) + sign * MICROSECOND
    for hours in (-25, -1, 0, 1, 30, 72, 241)
    for sign in (-1, 0, 1)
]

NAMES = [
    "Mesa",
    "mesa  ",
    " mesa",
    "Mesá",
    "Mesas",
    "Misa",
    "mesa\t",
    "Me🎁a",
    "M",
    "",
    "  ",
    'Say "a",\nb ',
    None,
]
LONG_NAMES = ["ñ" * 255 + "  ", "ñ" * 256]
CATEGORIES = [
    "ELECTRONICS",
    "electrónicos ",
    "Electrónica",
    "electrod.",
    "Mobile phones",
    "MÓVIL",
    "Pc",
]
CATEGORIES += ["", "x" * 101, None]
CITIES = [
    "Bogotá",
    "BOGOTÁ ",
    "bogota",
    " Cali",
    "CALI ",
    "Calima",
    "Santiago de Cali",
    "Cartago",
    "Medellín",
]
CITIES += ["", None]
DEPOTS = ["Bodega", "bodega ", "Barranquilla"]
POSTAL_CODES = ["01", "01 ", "A1", "a1", "", "9" * 21, None]
EMAILS = [
    "ana@example.com",
    "ANA@example.com ",
    " ana@example.com",
    "ÑU@example.org",
    "ñu@example.org",
]
EMAILS += ["555", "", " ", None]
PHONES = [
    "555",
    "5.5-5",
    "+57 (1) 555",
    "+571555",
    "( )",
    "ext 9",
    "1" * 51,
    None,
    None,
    None,
]
STATUSES = ["Entregado", "Entregado", "ENTREGADO ", " Entregado"]
STATUSES += ["En tránsito", "En preparación", "Retrasado", "cancelado", None]
METHODS = ["Express", "EXPRESS ", "Exprés", "Estándar", None]
PRICES = [
    *map(
        Decimal,
        "-5 0 0.01 333.33 999.99 1000 3000 3000.01 50000 10000000 10000000.01".split(),
    ),
    None,
]
QUANTITIES = [-2, 0, 1, 1, 3, 101, None]
HOURS = [-24, 0, 1, 24, 48, 168, 169, 40000, None]


def generate_edge_case_extracts(seed=1):
    """Return rows for all extracts and snapshots, keyed by table name."""
    rng = random.Random(seed)
    pick = rng.choice

    def make_ids(count):
        return [-1, 0, *(2**33 + 3 * i for i in range(count - 2))]

    def foreign_key(parent_ids):
        return rng.choices(
            [parent_ids[2], pick(parent_ids), None, 7], weights=[33, 57, 5, 5]
        )[0]

    def random_time():
        return pick(TIMES) if rng.random() < 0.95 else None

    def add_delay(start):
        return (
            start + pick(DELAYS)
            if start and 1 < start.year < 9999 and rng.random() < 0.85
            else random_time()
        )

    def random_product():
        return (
            pick(NAMES + LONG_NAMES),
            pick(["Roble", "ROBLE ", None]),
            pick(CATEGORIES),
            pick(PRICES),
        )

    def add_duplicates(rows):
        with_duplicates = (
            rows + rng.sample(rows, len(rows) // 10) + [rows[5]] * (len(rows) // 3)
        )
        return rng.sample(with_duplicates, len(with_duplicates))

    def make_arrivals(count):
        """Return (id, arrival time) pairs whose times mostly increase with the id."""
        sorted_times = sorted(pick(TIMES) for _ in range(count))
        return [
            (key, ts if rng.random() < 0.8 else max(ts, pick(TIMES)))
            for key, ts in zip(make_ids(count), sorted_times)
        ]

    product_ids = make_ids(24)
    customer_ids = make_ids(30)
    employee_ids = make_ids(6)
    carrier_ids = make_ids(6)
    all_product_ids = product_ids + [11, 12]
    product_attrs = {key: random_product() for key in all_product_ids}
    sale_times = {key: random_time() for key in make_ids(90)}
    shipments = [
        (key, sale_id, add_delay(sale_times.get(sale_id)))
        for key in make_ids(90)
        for sale_id in [pick([*sale_times, None, 7])]
    ]

    def mutate_product(key):
        new_attrs = random_product()
        return [
            new_attrs[i] if rng.random() < 0.15 else value
            for i, value in enumerate(product_attrs[key])
        ]

    extracts = {
        "products": [(key, *product_attrs[key]) for key in product_ids],
        "product_changes": add_duplicates(
            [
                (key, product_id, *mutate_product(product_id), pick(TIMES), received_at)
                for key, received_at in make_arrivals(120)
                for product_id in [foreign_key(all_product_ids) or 11]
                if product_id in product_attrs
            ]
        ),
        "customers": [
            (
                key,
                pick(NAMES),
                pick(EMAILS),
                pick(PHONES),
                pick(NAMES),
                pick(CITIES + DEPOTS),
                pick(POSTAL_CODES),
            )
            for key in customer_ids
        ],
        "suppliers": [
            (key, pick(NAMES), pick(LONG_NAMES), pick(PHONES), pick(LONG_NAMES))
            for key in make_ids(8)
        ],
        "employees": [
            (
                key,
                pick(NAMES),
                pick(["Vendedor", "VENDEDOR ", None]),
                pick(EMAILS),
                pick(PHONES),
                random_time(),
            )
            for key in employee_ids
        ],
        "carriers": [
            (key, pick(NAMES), pick(NAMES), pick(PHONES), pick(EMAILS))
            for key in carrier_ids
        ],
        "routes": [
            (
                key,
                foreign_key(carrier_ids),
                pick(CITIES + DEPOTS),
                pick(CITIES + DEPOTS + ["Puerto"]),
                pick(HOURS),
            )
            for key in make_ids(24)
        ],
        "sale_headers": [
            (
                key,
                ts,
                foreign_key(customer_ids),
                foreign_key(employee_ids),
                pick(PRICES),
            )
            for key, ts in sale_times.items()
        ],
        "sale_details": add_duplicates(
            [
                (
                    key,
                    foreign_key(list(sale_times)),
                    foreign_key(all_product_ids),
                    pick(QUANTITIES),
                    pick(PRICES),
                    ts,
                )
                for key, ts in make_arrivals(450)
            ]
        ),
        "stock_readings": add_duplicates(
            [
                (
                    key,
                    foreign_key(product_ids),
                    pick([-1, 0, 0, 2, 1000, 1001, None]),
                    random_time(),
                    received_at,
                )
                for key, received_at in make_arrivals(300)
            ]
        ),
        "shipment_orders": [
            (
                key,
                sale_id,
                ts,
                pick(STATUSES),
                pick(METHODS),
                foreign_key(carrier_ids),
                add_delay(ts),
            )
            for key, sale_id, ts in shipments
        ],
        "shipment_details": [
            (key, pick([*make_ids(90), None, 7]), pick(CITIES), pick(POSTAL_CODES))
            for key in make_ids(110)
        ],
    }

    def make_snapshots(members):
        """Return snapshot rows in which members are deleted, reinserted, updated, new (id 7) or duplicated."""
        snapshot_rows = [
            (ts, key, *(pick(members)[1:] if rng.random() < 0.3 else values))
            for ts in (
                datetime(2024, 7, 20),
                datetime(2025, 4, 1),
                datetime(2025, 6, 1),
                datetime(2025, 7, 1),
            )
            for key, *values in [*members, (7, *pick(members)[1:])]
            for _ in range(pick([0, 1, 1, 2]))
        ]
        return [
            (row_id, *row)
            for row_id, row in zip(make_ids(len(snapshot_rows)), snapshot_rows)
        ]

    entities = ("customer", "supplier", "employee", "carrier")
    return extracts | {
        f"{entity}_snapshots": make_snapshots(extracts[f"{entity}s"])
        for entity in entities
    }
