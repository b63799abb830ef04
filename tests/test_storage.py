from itertools import product
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, input_file_name, lit

from routebasket.operators.orders import order_lines
from routebasket.plans.features import recent_suggestions
from routebasket.plans.ingestion import load_active_products, load_order_history
from routebasket.session import session_options, run_concurrently
from routebasket.settings import DEFAULTS
from routebasket.sources import tables
from routebasket.sources.history_table import HistoryTable
from routebasket.sources.inputs import InputError, Inputs
from routebasket.sources.order_files import (
    order_file_path,
    read_order_file,
    write_order_file,
)
from routebasket.sources.storage import (
    materialize,
    release_materialized,
    get_shared_folder,
    working_scope,
)
from tests.support import (
    TARGET_DATE,
    date_days_ago,
    read_csv_lines,
    collect_sorted_rows,
)

ORDER_HEADER = "Pais,Compania,Sucursal,Cliente,Modulo,Producto,Cajas,Unidades,Fecha"


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    edge_case_chars = ["", "a", " ", "\t", '"', ",", "\\", "\n", "\r", "#", "é", "\0"]
    texts = [
        None,
        *sorted({"".join(parts) for parts in product(edge_case_chars, repeat=3)}),
    ]
    df = spark.createDataFrame(
        [(text, text) for text in texts], "first string, last string"
    )
    tables.write_csv(df, f"{tmp_path}/texts")
    assert collect_sorted_rows(
        tables.read_csv(spark, f"{tmp_path}/texts", df.schema)
    ) == collect_sorted_rows(df)


def test_active_products_csv_matches_returned_dataframe(spark, awkward, tmp_path):
    products_df = load_active_products(spark, awkward, output=tmp_path)
    assert collect_sorted_rows(
        tables.read_csv(spark, f"{tmp_path}/active_products", products_df.schema)
    ) == collect_sorted_rows(products_df)


def test_reading_one_model_group_prunes_other_partitions(spark, tmp_path):
    df = spark.range(200).select(
        "id", (col("id") % 20).cast("string").alias("model_group")
    )
    tables.write_by_model_group(df, f"{tmp_path}/groups", buckets=5)
    group_df = tables.read_model_groups(spark, f"{tmp_path}/groups", "7")
    partition_dir = Path(group_df.select(input_file_name()).first()[0]).parent.name
    other_files = [
        file
        for file in tmp_path.rglob("*.parquet")
        if file.parent.name != partition_dir
    ]
    for file in other_files:
        file.write_text("made unreadable for the test")
    assert other_files
    assert collect_sorted_rows(group_df) == [
        (number, "7") for number in range(7, 200, 20)
    ]


def create_order_lines(spark, count):
    recommendations_df = spark.range(count).selectExpr(
        "30 AS company",
        "array(7, 301, NULL)[id % 3] AS branch",
        "id DIV 2 AS customer_code",
        "CAST(NULL AS BIGINT) AS module",
        "1000 - id AS sku",
        "'OPTIMIZAR' AS segment",
        "'WATER' AS category",
        "id % 2 + 1 AS category_rank",
    )
    return order_lines(recommendations_df.repartition(3), DEFAULTS)


def test_order_file_is_sorted_across_partitions_and_preserves_leading_zeros_and_nulls(
    spark, tmp_path
):
    with session_options(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_order_file(create_order_lines(spark, 60), str(tmp_path), TARGET_DATE)
    headers, lines = read_csv_lines(Path(order_file_path(tmp_path, TARGET_DATE)))
    assert headers == {ORDER_HEADER}
    assert lines == [
        f"MX,0030,{['07', '301', ''][n % 3]},{n // 2},,{1000 - n},1,0,2024-05-17"
        for n in range(60)
    ]
    history_df = load_order_history(spark, Inputs(spark, order_folder=tmp_path))
    assert collect_sorted_rows(history_df) == [
        (TARGET_DATE, n + 1, f"MX|0030|{n // 2}", 1000 - n) for n in range(60)
    ]


def test_empty_rerun_overwrites_only_its_run_date(spark, tmp_path):
    for run_date, count in [(date_days_ago(0), 4), (TARGET_DATE, 6), (TARGET_DATE, 0)]:
        write_order_file(create_order_lines(spark, count), str(tmp_path), run_date)
    assert read_csv_lines(Path(order_file_path(tmp_path, TARGET_DATE))) == (
        {ORDER_HEADER},
        [],
    )
    assert read_order_file(spark, str(tmp_path), date_days_ago(0)).count() == 4


def test_order_history_reads_plain_csv_files_and_ignores_invalid_filenames(
    spark, tmp_path
):
    assert load_order_history(spark, Inputs(spark, order_folder=tmp_path)).isEmpty()
    invalid_filenames = [
        "orders_2024-04-31.csv",
        "old_orders_2024-05-10.csv",
        "orders_2024-05-14.csv.bak",
    ]
    for filename in ["orders_2024-05-15.csv", *invalid_filenames]:
        (tmp_path / filename).write_text(
            f"{ORDER_HEADER}\nMX,0030,07,5,,100,1,0,2001-01-01\n"
        )
    assert collect_sorted_rows(
        load_order_history(spark, Inputs(spark, order_folder=tmp_path))
    ) == [(date_days_ago(1), 1, "MX|0030|5", 100)]


def test_empty_order_file_counts_as_a_recent_run(spark, tmp_path):
    for run_date, count in [
        (date_days_ago(5), 2),
        (date_days_ago(3), 1),
        (date_days_ago(1), 0),
        (TARGET_DATE, 0),
    ]:
        write_order_file(create_order_lines(spark, count), str(tmp_path), run_date)
    settings = DEFAULTS.with_rules(suggested_runs=2)
    suggestions_df = recent_suggestions(
        spark, Inputs(spark, order_folder=tmp_path), settings=settings
    )
    assert collect_sorted_rows(suggestions_df) == [
        ("MX|0030|0", 1000, 1, date_days_ago(3))
    ]


def test_order_folder_without_success_marker_is_ignored(spark, tmp_path):
    write_order_file(create_order_lines(spark, 1), str(tmp_path), date_days_ago(3))
    (tmp_path / f"orders_{date_days_ago(2)}.csv/_temporary").mkdir(parents=True)
    (tmp_path / f"orders_{date_days_ago(1)}.csv").mkdir()
    (tmp_path / f"orders_{date_days_ago(1)}.csv/part-0.csv").write_text(
        f"{ORDER_HEADER}\nMX,0030,07,5,,100,1,0,2024-05-15\n"
    )
    settings = DEFAULTS.with_rules(suggested_runs=1)
    suggestions_df = recent_suggestions(
        spark, Inputs(spark, order_folder=tmp_path), settings=settings
    )
    assert collect_sorted_rows(suggestions_df) == [
        ("MX|0030|0", 1000, 1, date_days_ago(3))
    ]


def test_interrupted_republish_always_leaves_one_complete_copy(
    spark, tmp_path, monkeypatch
):
    output_dirs = [f"{tmp_path}/orders", f"{tmp_path}/backup"]
    original_write_csv = tables.write_csv

    def republish(count: int, writes_before_failure: int) -> list[int]:
        remaining_writes = iter(range(writes_before_failure))

        def write_or_fail(df, path):
            original_write_csv(
                (
                    df
                    if next(remaining_writes, None) is not None
                    else df.filter("raise_error('stopped') IS NULL")
                ),
                path,
            )

        with monkeypatch.context() as patched, pytest.raises(
            Exception, match="stopped"
        ):
            patched.setattr(tables, "write_csv", write_or_fail)
            write_order_file(
                create_order_lines(spark, count),
                output_dirs[0],
                TARGET_DATE,
                output_dirs[1],
            )
        complete_dirs = [
            output_dir
            for output_dir in output_dirs
            if tables.is_finished(spark, order_file_path(output_dir, TARGET_DATE))
        ]
        return [
            read_order_file(spark, output_dir, TARGET_DATE).count()
            for output_dir in complete_dirs
        ]

    write_order_file(
        create_order_lines(spark, 2), output_dirs[0], TARGET_DATE, output_dirs[1]
    )
    assert republish(3, writes_before_failure=0) == [2]
    assert republish(4, writes_before_failure=1) == [4]
    assert republish(5, writes_before_failure=0) == [4]


def test_reused_inputs_pick_up_new_order_files(spark, tmp_path):
    inputs = Inputs(spark, order_folder=tmp_path)
    for run_count, run_date in enumerate([date_days_ago(2), date_days_ago(1)], start=1):
        write_order_file(create_order_lines(spark, 1), str(tmp_path), run_date)
        assert collect_sorted_rows(recent_suggestions(spark, inputs), "runs") == [
            (run_count,)
        ]
        assert load_order_history(spark, inputs).count() == run_count


def test_replace_run_isolates_failures_and_records_empty_runs(spark, tmp_path):
    table = HistoryTable(spark, f"{tmp_path}/history")
    previous_rows = [(date_days_ago(1), "a", 1), (date_days_ago(1), "a", 1)]
    table.create(
        spark.createDataFrame(
            [*previous_rows, (TARGET_DATE, "b", 2)],
            "run_date date, customer_id string, sku bigint",
        )
    )
    failing_df = spark.range(1).selectExpr(
        "string(raise_error('stopped')) AS customer_id", "id AS sku"
    )
    with pytest.raises(Exception, match="stopped"):
        table.replace_run(TARGET_DATE, failing_df)
    (tmp_path / f"history/run_date={TARGET_DATE}/part-0.parquet").write_text(
        "half a file, made up for the test"
    )
    assert (collect_sorted_rows(table.read()), table.runs()) == (
        previous_rows,
        [date_days_ago(1)],
    )

    table.replace_run(TARGET_DATE, failing_df.limit(0))
    assert collect_sorted_rows(table.read()) == previous_rows
    assert table.runs() == [date_days_ago(1), TARGET_DATE]


def test_inputs_resolve_columns_by_name_and_report_all_errors(spark, empty):
    plan_df = Inputs(spark, empty)["visit_plan"]
    mismatched_schema_df = (
        plan_df.drop("notes")
        .withColumn("route", col("route").cast("int"))
        .withColumn("extra", lit(1))
    )
    assert (
        Inputs(
            spark,
            visit_plan=mismatched_schema_df.select(
                *sorted(mismatched_schema_df.columns)
            ),
        )["visit_plan"].dtypes
        == plan_df.dtypes
    )
    with pytest.raises(
        InputError,
        match="visit_plan lacks the columns cadence; input active_skus cannot be read",
    ):
        Inputs(spark, f"{empty}/nowhere", visit_plan=plan_df.drop("cadence")).require(
            "visit_plan", "active_skus"
        )


def test_materialize_writes_to_shared_folder(spark):
    materialized_df = materialize(spark.range(3))
    assert all(
        get_shared_folder(spark).removeprefix("file:") in file
        for file in materialized_df.inputFiles()
    )
    assert materialized_df.count() == 3


def test_cleanup_deletes_only_tables_materialized_in_scope(spark, tmp_path):
    outer_df = materialize(spark.range(3))
    persistent_df = tables.write_table(spark.range(3), f"{tmp_path}/own")
    with working_scope():
        (inner_df,) = run_concurrently(spark, lambda: materialize(spark.range(3)))
    release_materialized(persistent_df)
    assert not Path(inner_df.inputFiles()[0].removeprefix("file://")).exists()
    assert outer_df.count() == persistent_df.count() == 3


def test_shared_folder_requires_checkpoint_dir_on_a_cluster():
    def make_cluster_session(conf):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        get_shared_folder(
            make_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
        )
        == "hdfs:///shared/routebasket"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_cluster_session({}))
