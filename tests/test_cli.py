import pytest

from routebasket import cli
from tests.support import collect_sorted_rows, make_visit


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_job_uses_run_date_scope_and_path_options(spark, given, tmp_path):
    folder = given(
        visit_plan=[
            make_visit(1, visit_days="1"),
            make_visit(2, visit_days="1", route=2),
            make_visit(3, route=2),
        ]
    )
    options = f"--table visit_plan={folder}/visit_plan.parquet --run-date 2024-05-19 --scope routes=[2]"
    cli.main(["due_customers", *options.split(), "--result", f"{tmp_path}/due"])
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/due"), "customer_code"
    ) == [(2,)]


@pytest.mark.parametrize(
    ("command", "complaint"),
    [
        ("suggest_orders", "needs --run-date"),
        ("finish_orders --run-date 2024-05-16", "needs --output"),
        ("due_customers --run-date 2024-05-16 --resume", "takes no --resume"),
        (
            "apply_rules --run-date 2024-05-16 --rule stock_basis=week",
            "stock_basis must be one of",
        ),
        ("apply_rules --run-date 2024-05-16 --rule colour=red", "colour"),
        (
            "ingest_sales_files --heading colour=Farbe",
            "no delivered table or column is called colour",
        ),
        (
            "due_customers --run-date 2024-05-16 --prefix visit_plan=tours_",
            "reads no delivered files",
        ),
        (
            "due_customers --run-date 2024-05-16",
            "no location is given for input visit_plan",
        ),
    ],
)
def test_invalid_arguments_exit_nonzero_with_error_message(capsys, command, complaint):
    with pytest.raises(SystemExit) as exc_info:
        cli.main(command.split())
    assert exc_info.value.code != 0 and complaint in capsys.readouterr().err
