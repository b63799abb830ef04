"""Tests for report rows and schemas, using tables small enough to verify by hand."""

from decimal import Decimal

import pytest

from routebasket.plans import (
    data_reports,
    features,
    history_reports,
    publishing,
    rules,
    run_reports,
)
from tests.support import (
    TARGET_DATE,
    date_days_ago,
    assert_same_rows,
    read_csv_lines,
    make_order_line,
    make_sale,
    make_visit,
    write_tables,
)

C1, C2, C3, C4, C5, C6, C7 = (f"MX|0030|{code}" for code in range(1, 8))


def assert_report(df, expected_schema: str, expected_rows: list[tuple]) -> None:
    assert ", ".join(f"{name} {dtype}" for name, dtype in df.dtypes) == expected_schema
    assert_same_rows(df.collect(), expected_rows)


@pytest.fixture(scope="module")
def town(tmp_path_factory) -> str:
    """Write a dataset in which customer 1 is offered SKUs 1 and 3, and customer 2 (quota of one) is offered SKU 2.

    Customer 3 bought SKUs 1 to 6 yesterday, customers 4 and 7 have no sales, customer 5's assortment contains only
    an uncategorised SKU, and customer 6 is not due for a visit.
    SKU 4 has no stock, SKU 5 is inactive, and SKU 9, the most popular, last sold 20 days ago.
    """
    categories = {1: "WATER", 2: "WATER", 3: "JUICE", 4: "SODA", 5: "TEA", 6: None}
    assortments = {
        1: [1, 2, 3, 4, 5, 6],
        2: [1, 2, 3, 9],
        3: [1],
        4: [1, 2, 3, 3, 5],
        5: [6],
    }
    stock = [(1, 50), (1, 20), (2, 50), (3, 0.5), (5, 50), (6, 50)]
    return write_tables(
        tmp_path_factory.mktemp("town"),
        visit_plan=[
            *(
                make_visit(1),
                make_visit(2, None, segment_code="S1", visit_days="5;2"),
                make_visit(3),
                make_visit(4, segment_code="S4"),
            ),
            *(
                make_visit(5),
                make_visit(6, visit_days="1"),
                make_visit(7, route=2, branch=None),
            ),
        ],
        sales_extract=[
            *(make_sale(customer, 9, 20) for customer in (1, 2, 5)),
            *(
                make_sale(3, sku, 1, category=name, cases=0.1 if sku == 3 else 1)
                for sku, name in categories.items()
            ),
            make_sale(6, 3, 1, route=2),
        ],
        customer_assortment=[
            {"company": 30, "customer_code": c, "sku": sku}
            for c in assortments
            for sku in assortments[c]
        ],
        stock_snapshot=[
            {"company": 30, "branch": 7, "sku": sku, "stock_cases": cases}
            for sku, cases in stock
        ],
        active_skus=[{"sku": sku} for sku in (1, 2, 3, 4, 6, 9)],
        order_history=[make_order_line(2, 1)],
        customer_segments=[{"customer_id": C1, "segment": "MANTENER"}],
        product_master=[
            {"sku": 1, "description": text, "status": "A", "instance": "MX"}
            for text in ("Still", "Pure")
        ],
    )


def test_candidate_funnel(spark, town):
    stages = [
        *[
            ("candidates", 28, 4, 7),
            ("route", 24, 4, 6),
            ("assortment", 11, 4, 6),
            ("stock", 10, 4, 5),
        ],
        *[("inactive", 9, 4, 4), ("suggested", 8, 4, 4), ("bought", 7, 3, 4)],
    ]
    assert_report(
        run_reports.candidate_funnel(spark, town),
        "stage_no int, stage string, candidates bigint, customers bigint, skus bigint, skus_per_customer double",
        [
            (stage_no, *stage, stage[1] / stage[2])
            for stage_no, stage in enumerate(stages)
        ],
    )


def test_unserved_customers(spark, town):
    assert_report(
        run_reports.unserved_due_customers(spark, town),
        "customer_id string, route bigint, segment string, candidates bigint, reason string",
        [
            *[(C3, 1, "OPTIMIZAR", 7, "bought"), (C4, 1, "MANTENER", 0, "no_sales")],
            *[
                (C5, 1, "OPTIMIZAR", 7, "no_category"),
                (C7, 2, "OPTIMIZAR", 0, "no_sales"),
            ],
        ],
    )


def test_slots_are_compacted_without_backfilling_from_lower_ranks(spark, town):
    assert_report(
        rules.candidate_slots_wide(spark, town, slots=4),
        "customer_id string, r1 bigint, r2 bigint, r3 bigint, r4 bigint",
        [
            (C1, 1, 2, 3, None),
            (C2, 2, 3, None, None),
            (C3, *[None] * 4),
            (C5, *[None] * 4),
        ],
    )


def test_rerank_by_trend_includes_fallback_candidates(spark, town):
    assert_report(
        rules.rerank_by_trend(spark, town).filter(f"customer_id != '{C1}'"),
        "customer_id string, sku bigint, model_rank int, category string, trend_rank int, offer_rank int",
        [(C2, 2, 3, "WATER", 2, 1), (C2, 3, 4, "JUICE", 2, 2), (C5, 6, 7, None, 2, 1)],
    )


PARETO_SCHEMA = "run_date date, basket string, customers bigint, basket_rank int, share double, running_share double"


def test_recommended_basket_reports(spark, town):
    assert_report(
        run_reports.top_category_baskets(spark, town),
        "basket_rank int, basket string, customers bigint",
        [(1, "WATER", 1), (2, "WATER-JUICE", 1)],
    )
    assert_report(
        run_reports.picked_basket_pareto(spark, town),
        f"{PARETO_SCHEMA}, within_80 boolean",
        [
            (TARGET_DATE, "1-3", 1, 1, 0.5, 0.5, True),
            (TARGET_DATE, "2", 1, 2, 0.5, 1.0, False),
        ],
    )


def test_stock_exposure(spark, town):
    assert_report(
        run_reports.order_stock_exposure(spark, town),
        "branch bigint, sku bigint, suggested_cases bigint, stock_cases decimal(18,4), shortfall decimal(28,4)",
        [
            (7, sku, 1, Decimal(cases), Decimal(shortfall))
            for sku, cases, shortfall in [(1, 50, 0), (2, 50, 0), (3, 0.5, 0.5)]
        ],
    )


def test_rule_variants(spark, town):
    assert_report(
        run_reports.compare_rule_variants(spark, town),
        "customer_id string, category string, current_sku bigint, current_rank int, older_sku bigint, "
        "older_rank int, outcome string",
        [
            (C1, "WATER", 1, 1, 1, 1, "same_sku"),
            (C1, "JUICE", 3, 2, None, None, "only_current"),
            (C1, "SODA", None, None, 4, 2, "only_older"),
            (C2, "WATER", 2, 1, 9, 1, "other_sku"),
            (C2, "JUICE", None, None, 3, 2, "only_older"),
        ],
    )


def test_cold_start_counts_buyers_who_are_not_due(spark, town):
    assert_report(
        run_reports.cold_start_suggestions(spark, town),
        "customer_id string, pick_rank int, sku bigint, buyers bigint",
        [(C4, 1, 3, 2), (C4, 2, 1, 1)],
    )


def test_schedule_report_counts_recommendations_and_customer_mix_counts_buyers(
    spark, town
):
    assert_report(
        run_reports.pick_schedule_counts(spark, town),
        "column_name string, value_text string, picks bigint",
        [
            *[("visit_days", "5", 2), ("visit_days", "5;2", 1), ("cadence", "F1", 3)],
            *[
                ("last_visit", "2024-05-09", 3),
                ("category", "WATER", 2),
                ("category", "JUICE", 1),
            ],
        ],
    )
    mix = {
        "regularity_class": "Irregular",
        "regularity": "Irregular",
        "tenure": "nf",
        "trade": None,
        "cadence": "F1",
    }
    expected = [(*label, 4) for label in mix.items()]
    assert_report(
        run_reports.due_customer_mix(spark, town),
        "label string, value string, customers bigint",
        expected,
    )


def test_recommendation_detail_with_backup_and_column_profile(spark, town, tmp_path):
    labels = (None, "KIOSK", "Irregular", None, "nf")
    assert_report(
        publishing.recommendation_detail(spark, town, output=tmp_path),
        "customer_id string, category string, sku bigint, category_count int, description string, trade string, "
        "subtrade string, regularity string, created date, tenure string, segment string, visit_days string, "
        "cadence string, last_visit date, company int, branch bigint, customer_code bigint, module bigint, "
        "route bigint, weight int, category_rank int",
        [
            (
                C1,
                "WATER",
                1,
                2,
                "Pure",
                *labels,
                "OPTIMIZAR",
                "5",
                "F1",
                date_days_ago(7),
                30,
                7,
                1,
                11,
                1,
                1,
                1,
            ),
            (
                C1,
                "JUICE",
                3,
                2,
                None,
                *labels,
                "OPTIMIZAR",
                "5",
                "F1",
                date_days_ago(7),
                30,
                7,
                1,
                11,
                1,
                4,
                2,
            ),
            (
                C2,
                "WATER",
                2,
                2,
                None,
                *labels,
                "BLINDAR",
                "5;2",
                "F1",
                date_days_ago(7),
                30,
                7,
                2,
                11,
                1,
                1,
                1,
            ),
        ],
    )
    detail_csv, backup_csv = (
        read_csv_lines(tmp_path / f"{name}/target_date={TARGET_DATE}")
        for name in ("detail", "detail_backup")
    )
    assert detail_csv == backup_csv and len(detail_csv[1]) == 3
    assert_report(
        run_reports.profile_detail_columns(spark, town).filter(
            "column_name IN ('sku', 'description', 'trade')"
        ),
        "column_name string, row_count bigint, null_count bigint, distinct_count bigint",
        [("sku", 3, 0, 3), ("description", 3, 2, 1), ("trade", 3, 3, 0)],
    )


def test_sales_are_attributed_to_the_customers_planned_route(spark, town):
    assert_report(
        data_reports.routes_without_sales(spark, town),
        "customer_id string, route bigint, branch bigint, is_due boolean",
        [(C7, 2, None, True)],
    )


def test_reassignments_exclude_null_and_unchanged_routes(spark, given):
    reassigned_sales = [
        make_sale(1, days_ago=9, route=5),
        make_sale(1, days_ago=3, route=5, net_amount=-4),
    ]
    reassigned_sales += [make_sale(2, route=5, net_amount=None)]
    other_sales = [
        make_sale(2, days_ago=None, route=6),
        make_sale(1, route=None),
        make_sale(1),
        make_sale(3, route=5),
    ]
    assert_report(
        data_reports.route_reassignments(
            spark,
            given(
                visit_plan=[make_visit(1), make_visit(2)],
                sales_extract=reassigned_sales + other_sales,
            ),
        ),
        "sale_route bigint, planned_route bigint, customers bigint, line_count bigint, net_amount decimal(28,2), "
        "last_sale date",
        [(5, 1, 2, 3, Decimal(6), date_days_ago(3)), (6, 1, 1, 1, Decimal(10), None)],
    )


def test_intake_reconciliation_assigns_first_matching_outcome(spark, given):
    sales = [
        make_sale(1, "x", batch_date=1, company=31),
        make_sale(1, batch_date=1),
        make_sale(1, "x", company=31),
        make_sale(9, "x"),
    ]
    sales += [
        make_sale(9),
        make_sale(2),
        make_sale(1),
        make_sale(1),
        make_sale(1, net_amount=None),
    ]
    source = given(
        sales_extract=sales, visit_plan=[make_visit(1), make_visit(2, visit_days="1")]
    )
    single_line_outcomes = [
        (outcome, 1, 1, Decimal(10))
        for outcome in ("other_company", "bad_product", "not_planned", "not_due")
    ]
    assert_report(
        data_reports.reconcile_sales_intake(spark, source),
        "outcome string, line_count bigint, customers bigint, net_amount decimal(28,2)",
        [
            ("other_batch", 2, 2, Decimal(20)),
            *single_line_outcomes,
            ("kept", 3, 1, Decimal(20)),
        ],
    )


def test_branch_coverage_and_branch_csv_export(spark, given, tmp_path):
    sales = [
        make_sale(1, 1),
        make_sale(1, 1),
        make_sale(2, 2, route=2),
        make_sale(1, 1, branch=112, route=None),
        make_sale(3, 3, branch=None),
    ]
    assert_report(
        data_reports.branch_coverage(
            spark, given(sales_extract=[*sales, make_sale(company=31)]), output=tmp_path
        ),
        "company int, branch bigint, skus bigint, customers bigint, routes bigint",
        [(30, 7, 2, 2, 2), (30, 112, 1, 1, 0), (31, 7, 1, 1, 1)],
    )
    headers, csv_rows = read_csv_lines(tmp_path / "branches")
    assert (headers, sorted(csv_rows)) == (
        {"company,branch"},
        ["30,112", "30,7", "31,7"],
    )


def test_recent_branch_skus_consider_only_the_latest_three_sale_dates(spark, given):
    days_ago_by_sku = {
        1: [3],
        2: [4],
        3: [0],
        4: [1, 0, -1],
        5: [1, 0, -1, -2],
        6: [None],
    }
    sales = [
        make_sale(1, sku, days_ago)
        for sku in days_ago_by_sku
        for days_ago in days_ago_by_sku[sku]
    ] + [make_sale(1, 1, 30, branch=8)]
    assert_report(
        features.branch_assortment(spark, given(sales_extract=sales)),
        "branch bigint, all_skus array<bigint>, recent_skus array<bigint>",
        [(7, [1, 2, 3, 4, 5, 6], [1, 4]), (8, [1], [])],
    )


def test_first_sales_line_determines_demoted_segment(spark, given):
    sales = [
        make_sale(1, days_ago=9, net_amount=0),
        make_sale(1, days_ago=2),
        make_sale(3),
    ]
    sales += [make_sale(2, days_ago=None, net_amount=-1), make_sale(2, net_amount=None)]
    labels = [
        (C1, "MANTENER"),
        (C1, "BLINDAR"),
        (C2, None),
        (C2, "blindar "),
        ("MX|30|3", "BLINDAR"),
    ]
    segments = [
        {"customer_id": customer_id, "segment": label} for customer_id, label in labels
    ]
    assert_report(
        features.assign_file_segments(
            spark, given(sales_extract=sales, customer_segments=segments)
        ),
        "customer_id string, segment string, demoted_lines bigint, demoted_segment string",
        [
            (C1, "BLINDAR", 1, "OPTIMIZAR"),
            (C2, "blindar ", 1, "blindar "),
            (C3, "OPTIMIZAR", 0, "OPTIMIZAR"),
        ],
    )


def test_order_coverage_includes_customers_without_a_route(spark, given):
    order_lines = [
        make_order_line(customer, sku, sucursal="07")
        for customer, sku in [(1, 1), (1, 1), (1, 2), (2, 1)]
    ]
    order_lines += [make_order_line(9, 1), make_order_line(1, 1, compania="30")]
    scopes = [
        ("run", "all", 4, 1, 2.0, 1.25),
        ("branch", "07", 2, 1, 2.0, 1.5),
        ("route", "1", 2, 1, 2.0, 1.5),
    ]
    scopes += [("branch", None, 2, 0, None, 1.0), ("route", None, 2, 0, None, 1.0)]
    assert_report(
        history_reports.order_coverage(
            spark,
            given(order_history=order_lines, visit_plan=[make_visit(1), make_visit(2)]),
        ),
        "run_date date, scope string, code string, customers bigint, routes bigint, customers_per_route double, "
        "products_per_customer double",
        [(date_days_ago(1), *scope) for scope in scopes],
    )


def test_pareto_80_percent_threshold_is_inclusive(spark, given):
    baskets = [[2, 1]] * 7 + [[1, 2], [10], [9, 9]]
    order_lines = [
        make_order_line(c, sku, line_no=9 * c + n)
        for c, basket in enumerate(baskets)
        for n, sku in enumerate(basket)
    ]
    ranked_baskets = [
        ("2-1", 7, 1, 0.7, 0.7),
        ("1-2", 1, 2, 0.1, 0.8),
        ("10", 1, 3, 0.1, 0.9),
        ("9-9", 1, 4, 0.1, 1.0),
    ]
    assert_report(
        history_reports.sku_basket_pareto(
            spark, given(order_history=order_lines[::-1])
        ),
        f"{PARETO_SCHEMA}, within_80 boolean",
        [(date_days_ago(1), *row, row[2] <= 2) for row in ranked_baskets],
    )


def test_repeat_audit_flags_repeats_after_14_runs_but_not_15(spark, given):
    order_lines = [make_order_line(9, run, 2 * run) for run in range(16)]
    order_lines += [
        make_order_line(1, 1, 28),
        make_order_line(1, 1, 0),
        make_order_line(1, 1, 0),
        make_order_line(2, 1, 30),
        make_order_line(2, 1, 0),
    ]
    assert_report(
        history_reports.repeat_suggestion_audit(
            spark, given(order_history=order_lines)
        ),
        "customer_id string, sku bigint, run_date date, previous_run date, runs_between int, days_between int",
        [(C1, 1, date_days_ago(0), date_days_ago(28), 14, 28)],
    )


def test_conversion_window_includes_day_6_and_excludes_day_7(spark, given):
    order_lines = [make_order_line(customer, 1, 6) for customer in (1, 1, 2, 3, 4)] + [
        make_order_line(1, 1, 5),
        make_order_line(1, 1, -1),
    ]
    sales = [
        make_sale(1, 1, 0),
        make_sale(1, 1, 6),
        make_sale(2, 1, -1),
        make_sale(3, 1, 7),
        make_sale(4, 1, 3, cases=-1),
    ]
    assert_report(
        history_reports.suggestion_conversion(
            spark, given(order_history=order_lines, sales_extract=sales)
        ),
        "run_date date, sku bigint, suggestions bigint, converted bigint, conversion_rate double, "
        "net_amount decimal(28,2), complete boolean",
        [
            (date_days_ago(6), 1, 4, 1, 0.25, Decimal(20), True),
            (date_days_ago(5), 1, 1, 1, 1.0, Decimal(10), False),
        ],
    )


def test_uplift_control_group_uses_customers_served_on_same_route_and_day(spark, given):
    offers = {1: 1, 2: 1, 3: 2, 4: 2, 5: 2, 6: 2, 7: 1}
    order_lines = [
        make_order_line(customer, sku, 6) for customer, sku in offers.items()
    ] * 2 + [make_order_line(3, 1, 5)]
    # Customer 5 bought SKU 1 14 days before the run and is excluded; customer 6 bought it a day earlier and is included.
    sales = [
        make_sale(1, 1, 6),
        make_sale(2, 1, 0),
        make_sale(3, 1, 2),
        make_sale(4, 1, -1),
        make_sale(5, 1, 20),
        make_sale(6, 1, 21),
    ]
    visits = [
        make_visit(customer, route=2 if customer == 7 else 1) for customer in offers
    ]
    assert_report(
        history_reports.suggestion_uplift(
            spark,
            given(order_history=order_lines, sales_extract=sales, visit_plan=visits),
        ),
        "sku bigint, offered bigint, controls bigint, offered_buyers bigint, control_buyers bigint, "
        "expected_buyers double, lift double",
        [(1, 2, 3, 2, 1, 2 / 3, 3.0), (2, 4, 2, 0, 0, 0.0, None)],
    )
