"""Generators for random, synthetic input tables with a high proportion of edge cases."""

import random
from datetime import datetime, timedelta, timezone

from tests.support import date_days_ago, make_order_line, make_sale, make_visit

SKUS = [*range(101, 117), 999_999_999_999_999_999]
CUSTOMERS = [*range(1, 46), 2**32 + 1, 2**62]
CATEGORIES = [
    "TÓNICO",
    "NÉCTAR",
    "SUERO",
    "REFRESCO",
    "Refresco",
    "PRE-MEZCLA",
    "ÁLOE",
    "\U0001f964",
    "Ａ",
]
PADDING = ["", "", "", " ", "\t", " ", "　"]
SALE_AGES = [None, -40, -3, 0, 1, 2, 3, 4, 12, 13, 14, 29, 30, 59, 60]
MALFORMED_KEYS = [
    None,
    "",
    "MX|",
    "MX|101-P",
    "MX| 101",
    "MX|+101",
    "MX|101\n",
    "MX|١٠١",
    "MX|" + "1" * 19,
]
SEGMENT_LABELS = [
    "BLINDAR",
    "MANTENER",
    "DESARROLLAR",
    "OPTIMIZAR",
    "blindar",
    " MANTENER",
    "ZZZ",
    None,
]


def _route_for_customer(customer: int) -> int:
    """Return the customer's route. Routes 8 and 9 sell too few products to get their own models."""
    return [20001, 20001, 20005, 20005, 8, 9][customer % 6]


def _generate_sales(rng: random.Random) -> list[dict]:
    choice, rows = rng.choice, []
    for _ in range(2400):
        customer = (
            1 if rng.random() < 1 / 3 else choice(CUSTOMERS[:38] + CUSTOMERS[-2:])
        )
        sku = choice(
            {8: SKUS[:6], 9: SKUS[3:12]}.get(_route_for_customer(customer), SKUS)
        )
        if (customer + sku) % 3 == 0:
            continue
        category = choice(PADDING) + CATEGORIES[sku % len(CATEGORIES)] + choice(PADDING)
        row = make_sale(
            customer,
            days_ago=(
                None
                if customer == 7
                else choice(
                    [choice(SALE_AGES), rng.randrange(30 * (customer % 15 + 1))]
                )
            ),
            product_key=choice(
                [f"MX|0030|{sku}"] * 8
                + [f"MX|00{sku}", str(sku), choice(MALFORMED_KEYS)]
            ),
            company=choice([30] * 12 + [47]),
            batch_date=choice([20240516] * 12 + [20240515]),
            cases=choice([1, 1, 2, 3, 0.5, -1, 0, None]),
            unit_cases=choice([1, 2, -2, 0, None]),
            net_amount=choice([10, 10, 20, -10, 0, None]),
            branch=None if customer == 13 else choice([7, 7, 112, None]),
            route=choice([_route_for_customer(customer)] * 6 + [20002, None]),
            module=choice([1, 2, None]),
            brand=choice(
                ["ZUMVREO", " ZUMVREO\t", "Zumvreo", "ZUMVREO LIGHT", " ", None]
            ),
            category=None if sku == 104 else choice([category] * 30 + [None, "ÚLTIMA"]),
            trade=choice(["RETAIL", "retail", "", None]),
            subtrade=(
                None
                if customer % 9 == 0
                else choice(["TIENDITA", "CAFÉ; BAR", "FONDA", "", None])
            ),
            created=choice(
                [
                    None,
                    0,
                    -5,
                    20230231,
                    20231301,
                    20230517,
                    20230518,
                    20200229,
                    2**31 - 1,
                ]
            ),
        )
        rows += [row] * choice([1, 1, 1, 2])
    return rows


def _generate_visits(rng: random.Random) -> list[dict]:
    choice = rng.choice
    rows = [
        make_visit(customer, -1, route=_route_for_customer(customer), branch=None)
        for customer in (1, 7, 13, 42, 43)
    ]
    rows += [
        make_visit(90, route=555),
        make_visit(91, route=555, branch=None, visit_days=None),
    ]
    for customer in CUSTOMERS * 2:
        row = make_visit(
            customer,
            days_ago=choice([None, 7, 13, 14, 20, 21, 27, 28]),
            company=choice([30] * 10 + [47]),
            channel=choice([2] * 10 + [1, None]),
            route=choice([_route_for_customer(customer)] * 10 + [None]),
            branch=choice([7, 7, 112, None]),
            module=choice([1, 2, None]),
            visit_days=choice(
                ["5", "2;5", "2;3;4;5", "1;3;5;7"] * 5 + ["2; 5", "15", "5.0", "", None]
            ),
            cadence=choice(["F1"] * 14 + ["F2", "F2", "F3", "F4", "f1", None]),
            segment_code=choice(["S1", "S2", "S3", "S4", "S5", "S4 ", None]),
            notes=choice(
                [None, "", " padded ", 'say "hi",\r\nthen go', "back\\slash\\"]
            ),
        )
        rows += [row] * choice([1, 1, 2])
    return rows


def _generate_order_history(rng: random.Random) -> list[dict]:
    choice, rows = rng.choice, []
    invalid_names = [
        "orders_2024-04-31.csv",
        "old_orders_2024-05-10.csv",
        "ORDERS_2024-05-10.csv",
        "orders_2024-05-10.csv\n",
    ]
    for line_no in rng.sample(range(5000), 330):
        row = make_order_line(
            choice(CUSTOMERS[:20]),
            choice(SKUS[:9]),
            choice([-2, -1, *range(0, 6), *range(8, 22)]),
            line_no,
            compania=choice(["0030"] * 8 + ["30", "0047"]),
            sucursal=choice(["07", "07", "112", None]),
        )
        rows.append(
            {
                **row,
                "file_name": choice([row["file_name"]] * 12 + [choice(invalid_names)]),
            }
        )
    return rows


def _generate_inventory(rng: random.Random) -> list[dict]:
    choice = rng.choice
    return [
        {
            "inventory_date": date_days_ago(choice([0, 0, 0, 1, None])),
            "country": choice(["MX"] * 8 + ["ZZ", None]),
            "period": choice(["202405"] * 8 + ["202404", None]),
            "branch_key": choice(
                ["MX|7", "MX|007", "MX|112", "MX|112|X", "MX|999", "MX", None]
            ),
            "article_key": choice([f"MX|{sku}|PT"] * 6 + [f"MX|{sku}", "MX|S/C", None]),
            "unit_cases": choice([0, 1, 2, 50, 50, -1, -50, None]),
        }
        for sku in SKUS * 12
    ]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    choice = rng.choice
    local_midnight = datetime(2024, 5, 16, 5, tzinfo=timezone.utc)
    return {
        "sales_extract": _generate_sales(rng),
        "visit_plan": _generate_visits(rng),
        "order_history": _generate_order_history(rng),
        "daily_inventory": _generate_inventory(rng),
        "customer_assortment": [
            {
                "customer_code": choice(CUSTOMERS[:2] + CUSTOMERS[3:]),
                "company": choice([30, 30, 47]),
                "sku": sku,
            }
            for sku in [*SKUS, None] * 110
        ],
        "customer_segments": [
            {
                "customer_id": choice(
                    [f"MX|0030|{code}"] * 4 + [f"MX|30|{code}", None]
                ),
                "segment": choice(SEGMENT_LABELS),
            }
            for code in rng.choices(CUSTOMERS, k=70)
        ],
        "stock_snapshot": [
            {
                "company": choice([30, 30, 47]),
                "branch": branch,
                "sku": sku,
                "stock_cases": choice([0, 3, 6, 90, 90, None]),
            }
            for sku in [*SKUS, None] * 3
            for branch in (7, 112)
        ],
        "product_master": [
            {
                "sku": sku,
                "description": choice(
                    [f"ITEM {sku}", 'AGUA, "1 L"', "árbol", "", None]
                ),
                "status": choice(["A", "A", "a", None]),
                "instance": choice(["MX", "MX", "MX ", None]),
            }
            for sku in [*SKUS, None] * 4
        ],
        "active_skus": [{"sku": sku} for sku in [*SKUS[1:], *SKUS[3:6], 5, None]],
        "blocked_skus": [{"sku": sku} for sku in (106, 106, 110, 5)],
        "landing_files": [
            {
                "file_key": f"landing/{size}/{seconds}{suffix}",
                "size_bytes": size,
                "last_modified": local_midnight + timedelta(seconds=seconds),
            }
            for size in (0, 1023, 1024)
            for seconds in (-1, 0, 86_399, 86_400)
            for suffix in ("", "/")
        ],
    }
