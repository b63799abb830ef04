"""Tests for the features used by the business rules, checked against hand-computed values."""

from datetime import date

from routebasket.plans import features
from routebasket.plans.ingestion import extract_pilot_sales
from routebasket.plans.preparation import enrich_sales, split_by_model_group
from routebasket.settings import DEFAULTS, WeightOverride
from routebasket.sources.tables import read_model_groups, read_weights_json
from tests.support import (
    RUN_DATE,
    date_days_ago,
    collect_as_dict,
    make_order_line,
    collect_sorted_rows,
    make_sale,
    make_visit,
)


def test_enrichment_prefers_visit_plan_values_and_avoids_join_fanout(spark, given):
    source = given(
        sales_extract=[make_sale(route=9, branch=3, module=4, brand=" ZUMVREO\t")] * 2
        + [make_sale(customer=2)],
        visit_plan=[make_visit(module=None)] * 2,
        product_master=[
            {"sku": 100, "description": text, "status": "A", "instance": "MX"}
            for text in ("b", "B", None)
        ],
    )
    enriched_df = enrich_sales(spark, source)
    assert (
        collect_sorted_rows(
            enriched_df, "route", "branch", "module", "brand", "description"
        )
        == [(1, 7, 4, "ZUMBREO", "B")] * 2
    )


def test_pilot_extract_is_valid_input_for_other_jobs(spark, given, tmp_path):
    source = given(
        sales_extract=[
            make_sale(1, route=9),
            make_sale(1, route=1),
            make_sale(2, route=1),
            make_sale(3, route=None),
        ],
        visit_plan=[make_visit(1), make_visit(1), make_visit(3, route=9)],
    )
    pilot_df = extract_pilot_sales(
        spark, source, settings=DEFAULTS.with_scope(routes=(1,)), output=tmp_path
    )
    assert collect_sorted_rows(pilot_df, "customer_code", "matched_by") == [
        (1, "both"),
        (1, "customer"),
        (2, "route"),
    ]
    assert collect_sorted_rows(
        features.customer_profile(spark, tmp_path / "pilot"), "customer_code"
    ) == [(1,), (2,)]


def test_route_needs_ten_skus_for_own_model_group_and_rerun_drops_stale_groups(
    spark, given, tmp_path
):
    def make_route_sales(route, num_skus):
        return [make_sale(sku=sku, route=route) for sku in range(num_skus)]

    split_by_model_group(
        spark, given(sales_extract=make_route_sales(5, 12)), output=tmp_path
    )
    routes_df = split_by_model_group(
        spark,
        given(sales_extract=make_route_sales(1, 9) + make_route_sales(2, 10)),
        output=tmp_path,
    )
    assert collect_as_dict(routes_df, "route", "model_group") == {1: "pool", 2: "2"}
    stored_df = read_model_groups(spark, f"{tmp_path}/sales_by_model_group")
    assert collect_sorted_rows(stored_df.groupBy("model_group").count()) == [
        ("2", 10),
        ("pool", 9),
    ]


def test_purchase_frequency_counts_distinct_days(spark, given):
    sales = [
        make_sale(days_ago=14),
        make_sale(days_ago=14, product_key="MX|00100"),
        make_sale(days_ago=15),
        make_sale(days_ago=None),
    ]
    assert collect_sorted_rows(
        features.purchase_frequency(spark, given(sales_extract=sales))
    ) == [(30, 1, 100, 2, date_days_ago(14), False)]


def test_weights_are_tiered_by_volume_and_round_trip_through_json(
    spark, given, tmp_path
):
    test_cases = {
        "short": ([50, 40, 30, 20, 10], [1, 2, 3, 4, 5]),
        "even": ([100, 90, 80, 40, 10, 9], [1, 1, 2, 2, 3, 8]),
        "uneven": ([1000, 50, 40, 20, 10, 9], [1, 1, 2, 2, 3, 8]),
        "zero mean": ([9, 9, 9, 8, 3, -38], [1, 1, 2, 2, 7, 8]),
    }
    sales = [
        make_sale(subtrade=name, category=f"TÉ {rank}", cases=volume)
        for name, (volumes, _) in test_cases.items()
        for rank, volume in enumerate(volumes)
    ]
    expected = sorted(
        (name, f"TÉ {rank}", weight)
        for name, (_, weights) in test_cases.items()
        for rank, weight in enumerate(weights)
    )
    weights_df = features.category_weights(
        spark, given(sales_extract=sales), output=tmp_path
    )
    assert collect_sorted_rows(weights_df, "subtrade", "category", "weight") == expected
    assert (
        collect_sorted_rows(read_weights_json(spark, f"{tmp_path}/category_weights"))
        == expected
    )


def test_override_replaces_all_weights_only_for_listed_subtrades(spark, given):
    sales = [
        make_sale(subtrade=subtrade, category=category)
        for subtrade in ("BAR", "GYM")
        for category in "AB"
    ]
    settings = DEFAULTS.with_rules(weight_override=WeightOverride(("BAR",), {"B": 1}))
    weights_df = features.override_category_weights(
        spark, given(sales_extract=sales), settings=settings
    )
    assert collect_sorted_rows(weights_df) == [
        ("BAR", "A", 5, "default"),
        ("BAR", "B", 1, "override"),
        ("GYM", "A", 1, "computed"),
        ("GYM", "B", 2, "computed"),
    ]


def test_empty_override_falls_back_to_default_weight(spark, given):
    settings = DEFAULTS.with_rules(weight_override=WeightOverride((None,), {}))
    weights_df = features.override_category_weights(
        spark, given(sales_extract=[make_sale(subtrade=None)]), settings=settings
    )
    assert collect_sorted_rows(weights_df) == [(None, "WATER", 5, "default")]


def test_sales_trend_compares_thirty_day_windows(spark, given):
    amounts = {-1: 1000, 0: 1, 29: 2, 30: 10, 59: 20, 60: 1000}
    sales = [
        make_sale(days_ago=days, net_amount=amount) for days, amount in amounts.items()
    ]
    trend_df = features.sales_trend(spark, given(sales_extract=sales))
    assert collect_sorted_rows(
        trend_df, "recent_amount", "prior_amount", "change_pct", "trend"
    ) == [(3, 30, -90, "B")]


def test_stock_cover_of_exactly_three_days_is_out_of_stock(spark, given):
    sales = [
        make_sale(days_ago=days, cases=cases)
        for days, cases in [(13, 99), (12, 4), (12, 6), (1, 2)]
    ]
    source = given(
        sales_extract=sales,
        stock_snapshot=[{"company": 30, "branch": 7, "sku": 100, "stock_cases": 18}],
    )
    assert collect_sorted_rows(
        features.stock_cover_by_day(spark, source), "cover_days", "in_stock"
    ) == [(3.0, False)]
    assert collect_sorted_rows(
        features.stock_cover_by_line(spark, source), "cover_days", "in_stock"
    ) == [(4.5, True)]


def test_warehouse_availability_with_zero_null_and_negative_values(spark, given):
    # Each case is (inventory, demand, expected availability).
    test_cases = [
        (0, 5, True),
        (0, None, False),
        (3, None, True),
        (3, 5, False),
        (5, 5, True),
        (None, 5, True),
    ]
    test_cases += [(3, 0, True), (-3, 0, False), (-6, -5, True), (6, -5, False)]
    base_row = {
        "inventory_date": RUN_DATE,
        "country": "MX",
        "period": "202405",
        "branch_key": "MX|7",
    }
    source = given(
        daily_inventory=[
            {**base_row, "article_key": f"MX|{sku}", "unit_cases": case[0]}
            for sku, case in enumerate(test_cases)
        ],
        sales_extract=[
            make_sale(sku=sku, unit_cases=case[1])
            for sku, case in enumerate(test_cases)
            if case[1] is not None
        ],
    )
    assert list(
        collect_as_dict(
            features.inventory_cover(spark, source), "sku", "available"
        ).values()
    ) == [c[2] for c in test_cases]


def test_regularity_classes(spark, given):
    def make_monthly_sales(customer, months_ago):
        months = [
            divmod(RUN_DATE.year * 12 + RUN_DATE.month - 1 - offset, 12)
            for offset in months_ago
        ]
        return [
            make_sale(customer, sale_date=date(year, month + 1, 1))
            for year, month in months
        ]

    histories = [
        range(1, 13),
        range(0, 13),
        range(1, 7),
        range(1, 5),
        range(1, 4),
        range(-9, 13),
    ]
    sales = [
        sale
        for customer, months_ago in enumerate(histories)
        for sale in make_monthly_sales(customer, months_ago)
    ]
    regularity_df = features.customer_regularity(spark, given(sales_extract=sales))
    classes = collect_as_dict(regularity_df, "customer_code", "regularity_class")
    assert list(classes.values()) == [
        "Super",
        "Frecuente",
        "Regular",
        "Riesgo",
        "Irregular",
        "Irregular",
    ]


def test_history_window_counts_runs_before_target_date(spark, given):
    history = [make_order_line(sku=run, days_ago=3 * run) for run in range(16)] + [
        make_order_line(sku=99, days_ago=-1)
    ]
    assert collect_sorted_rows(
        features.recent_suggestions(spark, given(order_history=history)), "sku"
    ) == [(n,) for n in range(14)]
