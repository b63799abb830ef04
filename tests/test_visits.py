from routebasket.plans.visits import (
    current_visit_plan,
    due_customers,
    route_visit_calendar,
)
from routebasket.settings import DEFAULTS
from tests.support import (
    date_days_ago,
    collect_as_dict,
    collect_sorted_rows,
    make_visit,
)


def test_null_last_visit_is_imputed_before_deduplication(spark, given):
    plan_df = current_visit_plan(
        spark,
        given(visit_plan=[make_visit(1, 10, route=1), make_visit(1, None, route=2)]),
    )
    assert collect_sorted_rows(plan_df, "route", "last_visit") == [
        (2, date_days_ago(7))
    ]


def test_tie_break_selects_one_whole_row_with_nulls_last(spark, given):
    rows = [
        make_visit(module=None, branch=1),
        make_visit(module=5, branch=None),
        make_visit(module=6, branch=2),
    ]
    assert collect_sorted_rows(
        current_visit_plan(spark, given(visit_plan=rows)), "module", "branch"
    ) == [(5, None)]


def test_segment_mapping_requires_exact_code_match(spark, given):
    codes = ["S1", "S2", "S4", "S3", "S4 ", "s1", None]
    plan_df = current_visit_plan(
        spark,
        given(
            visit_plan=[
                make_visit(n, segment_code=code) for n, code in enumerate(codes)
            ]
        ),
    )
    segments = list(collect_as_dict(plan_df, "customer_code", "segment").values())
    assert segments == ["BLINDAR", "DESARROLLAR", "MANTENER"] + ["OPTIMIZAR"] * 4


def test_customer_is_due_once_elapsed_days_reach_cadence_threshold(spark, given):
    cases = [
        ("F1", 0),
        ("F2", 13),
        ("F2", 14),
        ("F3", 20),
        ("F3", 21),
        ("F4", 27),
        ("F4", 28),
        ("F5", 99),
    ]
    rows = [
        make_visit(n, days, cadence=cadence) for n, (cadence, days) in enumerate(cases)
    ]
    due_df = due_customers(spark, given(visit_plan=rows))
    assert collect_sorted_rows(due_df, "cadence", "elapsed_days") == [
        ("F1", 0),
        ("F2", 14),
        ("F3", 21),
        ("F4", 28),
    ]


def test_scope_filters_customers_and_sets_customer_id_prefix(spark, given):
    rows = [
        make_visit(1),
        make_visit(2, company=47),
        make_visit(3, company=47, route=2),
    ]
    settings = DEFAULTS.with_scope(country="PE", company=47, routes=(2,))
    plan_df = current_visit_plan(spark, given(visit_plan=rows), settings=settings)
    assert collect_sorted_rows(plan_df, "customer_id") == [("PE|0047|3",)]


def test_each_projected_visit_resets_the_cadence(spark, given):
    calendar_df = route_visit_calendar(
        spark, given(visit_plan=[make_visit(days_ago=14, cadence="F2")]), days=45
    )
    # Elapsed days are counted up to the day before a visit, so two weeks later is still one day short of the threshold.
    assert collect_sorted_rows(calendar_df.filter("visited = 1"), "visit_date") == [
        (date_days_ago(-1),),
        (date_days_ago(-22),),
        (date_days_ago(-43),),
    ]
