"""End-to-end tests of the CLI jobs, using small hyperparameter grids passed as arguments."""

import os
import subprocess
import sys
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest

import staycast
from staycast import ChurnModel
from staycast.cli import main
from staycast.operators.tickets import summarise_tickets
from staycast.plans.inputs import read_scoring_tables
from staycast.sources.stored_tables import SnapshotTable, UpsertTable
from staycast.sources.tables import read_table, table_path
from tests import brute_force
from tests.comparison import assert_same_frames, run_sql


def run(command, **options):
    flags = [f"--{name.replace('_', '-')}={value}" for name, value in options.items()]
    main([*command.split(), *flags])


def get_table_paths(data_dir, **tables):
    return {option: table_path(data_dir, table) for option, table in tables.items()}


@pytest.fixture(scope="module")
def exports(medium_dir, tmp_path_factory):
    """Write the customer and ticket CSV exports and return their directories by CLI option."""
    export_dirs = {}
    for option, table in (("customers", "crm_csv"), ("tickets", "tickets_csv")):
        export_dirs[option] = tmp_path_factory.mktemp(table)
        query = f"SELECT file_name, list(raw_line ORDER BY line_id) FROM {table} GROUP BY ALL"
        for name, lines in run_sql(query, medium_dir)[1]:
            (export_dirs[option] / name).write_text("\n".join(lines), encoding="utf-8")
    return export_dirs


def test_train_score_and_evaluate_exports(spark, exports, tmp_path, capsys):
    grid = '{"trees": [2, 5], "max_depth": [3], "learning_rate": [0.4]}'
    run("train", **exports, model=tmp_path / "model", grid=grid)
    assert "weighted avg" in capsys.readouterr().out
    (version_dir,) = (tmp_path / "model").glob("v*")
    assert spark.read.parquet(f"{version_dir}/grid_scores").count() == 2
    training_scores = spark.read.parquet(f"{version_dir}/scores").collect()
    test_scores = [row for row in training_scores if row.subset == "test"]
    assert len(test_scores) == -(-len(training_scores) // 4)
    assert brute_force.scored_auc(test_scores) > 0.75

    run("score", **exports, model=tmp_path / "model", output=tmp_path / "out")
    scores = spark.read.parquet(f"{tmp_path}/out/scores").collect()
    assert (
        len(scores)
        == len(training_scores)
        + spark.read.parquet(f"{version_dir}/quarantine").count()
    )
    assert {(row.customerid, row.probability) for row in training_scores} <= {
        (row.customerid, row.probability) for row in scores
    }

    run("evaluate", scores=tmp_path / "out/scores", output=tmp_path / "reports")
    metrics = spark.read.parquet(f"{tmp_path}/reports/ranking_quality").first()
    assert metrics.roc_auc == pytest.approx(brute_force.scored_auc(scores))

    options = {
        "model": tmp_path / "model",
        "calibrator": tmp_path / "reports/calibrator",
    }
    run("score", **exports, **options, output=tmp_path / "again")
    calibrated_scores = spark.read.parquet(f"{tmp_path}/again/scores").collect()
    assert sum(row.calibrated for row in calibrated_scores) == pytest.approx(
        sum(r.churned for r in scores)
    )


def test_train_random_forest_on_csv_with_custom_columns(spark, tmp_path):
    # Synthetic data with string IDs, a custom numeric column and day-first dates.
    (tmp_path / "crm.csv").write_text(
        "CustomerID,Contract_Type,Recent_Plan_Change,Has_Bundled_Services,Support.Calls,Churned\n"
        + "".join(
            f"C{n},Monthly,None,{n % 2},{n % 10},{n % 10 > 7}\n" for n in range(200)
        )
    )
    (tmp_path / "tickets.csv").write_text(
        "TicketID,CustomerID,Date_Created,Ticket_Category,Resolution_Time_Hours,Was_Reopened\n"
        "T1,C1,27/05/2025,Billing,2.5,1\n"
    )
    run(
        "train",
        format="csv",
        date_format="dd/MM/yyyy",
        customers=tmp_path / "crm.csv",
        tickets=tmp_path / "tickets.csv",
        model=tmp_path / "model",
        model_type="rf",
        grid='{"trees": [15], "max_depth": [3]}',
    )
    model = ChurnModel.load(spark, f"{tmp_path}/model")
    assert (model.model_type, model.schema.columns[1]) == ("forest", "support_calls")
    scores = spark.read.parquet(f"{tmp_path}/model/v*/scores")
    assert scores.filter("customerid = 'C1'").first().tickets_last_90_days == 1
    assert brute_force.scored_auc(scores.collect()) == 1


@pytest.mark.parametrize("csv_format", ["csv", "open"])
def test_reads_multiline_records_and_quarantines_surplus_fields(
    spark, tmp_path, csv_format
):
    # Synthetic records; the second customer's charge has a decimal comma.
    (tmp_path / "crm.csv").write_text(
        "CustomerID,Contract_Type,Recent_Plan_Change,Has_Bundled_Services,Charge,Churned\n"
        "C1,Monthly,Same,1,20.5,0\nC2,Monthly,Same,1,59,90,1\n"
    )
    (tmp_path / "tickets.csv").write_text(
        "Notes,TicketID,CustomerID,Date_Created,Ticket_Category,Resolution_Time_Hours,"
        'Was_Reopened\n"two\nlines",1,C1,2025-05-27,Billing,2.5,1\n'
    )
    files = {"customers": tmp_path / "crm.csv", "tickets": tmp_path / "tickets.csv"}
    run("features", format=csv_format, **files, output=tmp_path / "out")
    features = spark.read.parquet(f"{tmp_path}/out/features")
    assert features.select("charge", "total_tickets", "avg_res_time").collect() == [
        (20.5, 1, 2.5)
    ]
    (rejected,) = spark.read.parquet(f"{tmp_path}/out/input/*/quarantine").collect()
    assert (rejected.raw_record, rejected.reason) == (
        "C2,Monthly,Same,1,59,90,1",
        "surplus_fields",
    )


def test_query_writes_result_and_rejects_existing_output(
    spark, small_dir, tmp_path, capsys
):
    run("query class_balance", data=small_dir, output=tmp_path / "out")
    with pytest.raises(SystemExit):
        run("query ticket_summary", data=small_dir, output=tmp_path / "out")
    assert "name a new output folder" in capsys.readouterr().err
    assert spark.read.parquet(f"{tmp_path}/out").count() == 2


def test_score_exits_with_error_when_model_is_missing(
    spark, small_dir, tmp_path, capsys
):
    with pytest.raises(SystemExit):
        run(
            "score",
            format="parquet",
            model=tmp_path / "model",
            customers=table_path(small_dir, "crm_new"),
            tickets=table_path(small_dir, "tickets_new"),
            output=tmp_path / "out",
        )
    assert "no trained model" in capsys.readouterr().err
    assert not (tmp_path / "out").exists()


def test_score_as_of_date_shifts_lookback_window(
    spark, small_dir, model_location, tmp_path
):
    tables = get_table_paths(small_dir, customers="crm_new", tickets="tickets_new")
    options = {"format": "parquet", "as_of": "2030-01-01", "model": model_location}
    run("score", **tables, **options, output=tmp_path)
    scores = spark.read.parquet(f"{tmp_path}/scores").collect()
    assert any(row.total_tickets for row in scores)
    assert not any(row.tickets_last_90_days for row in scores)


def test_retrain_preview_promote_and_roll_back(spark, odd_dir, model, tmp_path, capsys):
    live_dir = str(tmp_path / "live")
    candidate_dir = str(tmp_path / "trial")
    initial_model = replace(model, classifier=model.classifier.first_trees(2)).save(
        spark, live_dir
    )
    run("promote", candidate=live_dir, model=candidate_dir)
    tables = get_table_paths(
        odd_dir, customers="crm", tickets="tickets", outcomes="churn_outcomes"
    )
    new_tables = get_table_paths(
        odd_dir, new_customers="crm_new", new_tickets="tickets_new"
    )
    run("retrain", **tables, **new_tables, model=candidate_dir)
    request_log = get_table_paths(odd_dir, requests="api_requests")
    run(
        "preview",
        **request_log,
        model=live_dir,
        candidate=candidate_dir,
        output=tmp_path / "changes",
    )
    assert (
        spark.read.parquet(f"{tmp_path}/changes").filter("largest_change > 0").count()
        > 0
    )

    run("promote", candidate=candidate_dir, model=live_dir)
    assert "count_a.b" in ChurnModel.load(spark, live_dir).schema.names
    run("promote", candidate=live_dir, version=1, model=live_dir)
    assert ChurnModel.load(spark, live_dir).schema == initial_model.schema
    capsys.readouterr()
    run("versions", model=live_dir)
    assert [line[:9] for line in capsys.readouterr().out.splitlines()] == [
        f"{version} boosted" for version in (3, 2, 1)
    ]


def test_merge_backfill_and_refresh_update_tables(
    spark, small_dir, model, model_location, tmp_path
):
    tickets = get_table_paths(small_dir, tickets="tickets_new")
    for _ in range(2):
        run("merge --load-no 1", **tickets, table=tmp_path / "summary")
    columns = ["customerid", "total_tickets"]
    assert_same_frames(
        UpsertTable(spark, f"{tmp_path}/summary", ["customerid"])
        .read()
        .select(columns),
        summarise_tickets(read_table(spark, small_dir, "tickets_new")).select(columns),
    )

    run("backfill --as-of 2025-03-31 --months 2", **tickets, table=tmp_path / "past")
    snapshot_dates = (
        SnapshotTable(spark, f"{tmp_path}/past").read().select("as_of").distinct()
    )
    assert sorted(snapshot_dates.collect()) == [
        (date(2025, 2, 28),),
        (date(2025, 3, 31),),
    ]

    inputs = {
        **tickets,
        **get_table_paths(small_dir, customers="crm_new"),
        "model": model_location,
    }
    run("refresh --run-no 1", **inputs, table=tmp_path / "scores")
    run("refresh --run-no 2 --since 2025-08-18", **inputs, table=tmp_path / "scores")
    assert_same_frames(
        UpsertTable(spark, f"{tmp_path}/scores", ["row_id"])
        .read()
        .select("row_id", "probability"),
        model.score(*read_scoring_tables(spark, small_dir)).select(
            "row_id", "probability"
        ),
    )


def test_executors_do_not_need_the_package(large_dir, tmp_path):
    """Run from a different working directory so that only the driver can import the package."""
    import_root = str(Path(staycast.__file__).parents[1])
    script = f"import sys; sys.path.insert(0, {import_root!r}); from staycast.cli import main; main()"
    tables = get_table_paths(large_dir, customers="crm", tickets="tickets")
    args = [
        "--master=local[4]",
        "prepare",
        "--format=parquet",
        f"--output={tmp_path}/set",
    ]
    args += [f"--{option}={path}" for option, path in tables.items()]
    env = {name: value for name, value in os.environ.items() if name != "PYTHONPATH"}
    command = [sys.executable, "-c", script, *args]
    subprocess.run(command, cwd=tmp_path, env=env, check=True, timeout=600)
    _, rows = run_sql(
        f"SELECT avg(churned) FROM '{tmp_path}/set/train/*.parquet'", str(tmp_path)
    )
    assert rows == [(0.5,)]
