"""Tests for the business rules stage, using tables small enough to verify by hand."""

from dataclasses import replace

import pytest

from routebasket import Rules, WeightOverride
from routebasket.plans.publishing import merge_run_into_history
from routebasket.plans.rules import apply_rules, screen_candidates
from routebasket.settings import DEFAULTS
from tests.support import (
    RUN_DATE,
    date_days_ago,
    collect_as_dict,
    make_order_line,
    collect_sorted_rows,
    make_sale,
    select,
    make_visit,
)

SHOPPER, NEIGHBOUR = 1, 2
SHOPPER_FILTER = f"customer_id = 'MX|0030|{SHOPPER}'"


def build_eligible_product_tables(categories: dict[int, str]) -> dict[str, list[dict]]:
    """Build tables in which every given SKU is eligible for SHOPPER, with a recent sale to NEIGHBOUR on the same route."""
    return {
        "visit_plan": [make_visit(SHOPPER), make_visit(NEIGHBOUR)],
        "sales_extract": [make_sale(SHOPPER, 999, 100, category=None)]
        + [
            make_sale(NEIGHBOUR, sku, 1, category=category)
            for sku, category in categories.items()
        ],
        "customer_assortment": [
            {"company": 30, "customer_code": SHOPPER, "sku": sku} for sku in categories
        ],
        "stock_snapshot": [
            {"company": 30, "branch": 7, "sku": sku, "stock_cases": 50}
            for sku in categories
        ],
        "active_skus": [{"sku": sku} for sku in categories],
    }


def test_screening_records_the_rule_that_dropped_each_candidate(spark, given):
    tables = build_eligible_product_tables(dict.fromkeys(range(1, 8), "WATER"))
    for table, sku in [
        ("customer_assortment", 2),
        ("stock_snapshot", 3),
        ("active_skus", 4),
        ("active_skus", 2),
    ]:
        tables[table] = [row for row in tables[table] if row["sku"] != sku]
    tables["order_history"] = [
        make_order_line(SHOPPER, 5),
        make_order_line(SHOPPER, 1, compania="30"),
    ]
    tables["sales_extract"] += [
        make_sale(SHOPPER, 6, 13, cases=-1),
        make_sale(SHOPPER, 7, 14),
    ]
    drop_reasons = collect_as_dict(
        screen_candidates(spark, given(**tables)).filter(SHOPPER_FILTER),
        "sku",
        "dropped_by",
    )
    expected_reasons = {
        999: "route",
        2: "assortment",
        3: "stock",
        4: "inactive",
        5: "suggested",
        6: "bought",
    }
    assert drop_reasons == {1: None, 7: None, **expected_reasons}


def test_model_rank_only_breaks_ties_within_category_and_trend(spark, given, tmp_path):
    tables = build_eligible_product_tables(
        {1: "WATER", 2: "WATER", 3: "WATER", 4: "JUICE", 5: "JUICE"}
    )
    tables["sales_extract"].append(make_sale(NEIGHBOUR, 3, 40, net_amount=5))
    ranked_rows = [
        (f"MX|0030|{SHOPPER}", sku, rank)
        for rank, sku in enumerate([777, 5, 4, 1, 2, 3], start=1)
    ]
    unmatched_rows = [("MX|0030|55", 1, 1), (f"MX|30|{SHOPPER}", 4, 0)]
    candidates_path = f"{tmp_path}/candidates"
    candidates_df = spark.createDataFrame(
        ranked_rows * 2 + unmatched_rows,
        "customer_id string, sku bigint, model_rank int",
    )
    candidates_df.write.parquet(candidates_path)
    recommendations_df = apply_rules(spark, given(**tables), candidates=candidates_path)
    assert collect_sorted_rows(
        recommendations_df, "category_rank", "category", "sku"
    ) == [(1, "WATER", 3), (2, "JUICE", 5)]


@pytest.mark.parametrize(
    ("switch", "expected"),
    [
        ({}, [2, 5]),
        ({"stock_basis": "line"}, [1, 5]),
        ({"check_block_list": True}, [3, 5]),
        ({"check_inventory": True}, [4]),
        (
            {
                "weight_override": WeightOverride(("KIOSK",), {"JUICE": 1}),
                "quotas": {"OPTIMIZAR": 1},
            },
            [5],
        ),
    ],
)
def test_each_optional_rule_applies_independently(spark, given, switch, expected):
    tables = build_eligible_product_tables(
        {1: "WATER", 2: "WATER", 3: "WATER", 4: "WATER", 5: "JUICE"}
    )
    tables["sales_extract"] += [make_sale(NEIGHBOUR, 1, 1, cases=10)] * 2
    tables["blocked_skus"] = [{"sku": 2}]
    inventory_keys = {
        "country": "MX",
        "period": "202405",
        "branch_key": "MX|7",
        "article_key": "MX|4",
    }
    tables["daily_inventory"] = [
        {**inventory_keys, "inventory_date": RUN_DATE, "unit_cases": 9}
    ]
    recommendations_df = apply_rules(
        spark, given(**tables), settings=DEFAULTS.with_rules(**switch)
    )
    assert (
        list(collect_as_dict(recommendations_df, "category_rank", "sku").values())
        == expected
    )


def test_recommendations_merged_into_history_are_excluded_from_next_visit(
    spark, given, tmp_path
):
    source = given(**build_eligible_product_tables({1: "WATER", 2: "WATER"}))
    next_week_settings = replace(
        DEFAULTS, run_date=date_days_ago(-7), batch_date=RUN_DATE
    )
    merge_run_into_history(spark, source, output=tmp_path)
    history_df = merge_run_into_history(
        spark, source, settings=next_week_settings, output=tmp_path
    )
    assert collect_sorted_rows(history_df, "run_date", "sku") == [
        (date_days_ago(-1), 1),
        (date_days_ago(-8), 2),
    ]


@pytest.mark.parametrize(
    "mistake",
    [{"stock_basis": "week"}, {"segment_source": "crm"}, {"quotas": {"BLINDAR": 0}}],
)
def test_invalid_rules_raise_value_error(mistake):
    with pytest.raises(ValueError):
        Rules(**mistake)
