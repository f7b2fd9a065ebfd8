"""Test stream recovery from a worst-case crash: after a write, before the checkpoint commit."""

from dataclasses import replace
from datetime import date, datetime

import pytest
from pyspark.errors import StreamingQueryException

from staycast.operators.history import compute_daily_volume
from staycast.operators.tickets import summarise_tickets
from staycast.plans.inputs import read_scoring_tables
from staycast.sources.csv_exports import TICKETS_EXPORT, stream_lines
from staycast.streaming.base import stream_requests, stream_tickets
from staycast.streaming.exports import TicketExportStream
from staycast.streaming.requests import RequestHealthStream, RequestScoringStream
from staycast.streaming.tickets import (
    DailyTicketStream,
    LiveRescoreStream,
    TicketSummaryStream,
)
from tests.builders import (
    collect_by_key,
    make_customer_record,
    make_request,
    make_requests_table,
)
from tests.comparison import assert_same_frames, assert_same_rows

VALID_RECORDS = {
    "crm": [make_customer_record(), make_customer_record(Contract_Type="Flexi")],
    "tickets": [],
}


def append_to_landing(df, landing_dir):
    df.coalesce(1).write.parquet(str(landing_dir), mode="append")


def crash_after_writing(job, source_df):
    original_write = job.write

    def write_and_crash(batch_df, batch_no):
        original_write(batch_df, batch_no)
        raise RuntimeError("stopped")

    job.write = write_and_crash
    with pytest.raises(StreamingQueryException, match="stopped"):
        job.catch_up(source_df)


def replay_tickets(spark, tickets_df, landing_dir, make_job):
    """Stream the newest tickets, crash, then restart with the older tickets as late data."""
    append_to_landing(tickets_df.filter("loaded_at >= '2025-06-01'"), landing_dir)
    crash_after_writing(make_job(), stream_tickets(spark, str(landing_dir)))
    append_to_landing(tickets_df.filter("loaded_at < '2025-06-01'"), landing_dir)
    job = make_job()
    job.catch_up(stream_tickets(spark, str(landing_dir)))
    return job.read()


def test_streaming_ticket_summary_matches_batch(spark, small_dir, tmp_path):
    _, tickets_df = read_scoring_tables(spark, small_dir)
    result_df = replay_tickets(
        spark,
        tickets_df,
        tmp_path / "in",
        lambda: TicketSummaryStream(spark, f"{tmp_path}/job"),
    )
    assert_same_frames(
        result_df.drop("categories", "category_rows"), summarise_tickets(tickets_df)
    )
    category_counts_df = (
        tickets_df.groupBy("customerid", "ticket_category").count().dropna()
    )
    assert sorted(category_counts_df.collect()) == [
        (row.customerid, *category_count)
        for row in sorted(result_df.collect())
        for category_count in zip(row.categories, row.category_rows)
    ]


def test_late_tickets_update_daily_volume(spark, small_dir, tmp_path):
    _, tickets_df = read_scoring_tables(spark, small_dir)
    result_df = replay_tickets(
        spark,
        tickets_df,
        tmp_path / "in",
        lambda: DailyTicketStream(spark, f"{tmp_path}/job"),
    )
    assert_same_frames(result_df, compute_daily_volume(tickets_df))


def test_live_rescoring_matches_batch_and_pins_model_version(
    spark, small_dir, model, tmp_path
):
    customers_df, tickets_df = read_scoring_tables(spark, small_dir)
    model_versions = iter(
        [model, replace(model, classifier=model.classifier.first_trees(1))]
    )

    def make_job():
        next(model_versions).save(spark, f"{tmp_path}/model")
        return LiveRescoreStream(customers_df, f"{tmp_path}/model", f"{tmp_path}/job")

    result_df = replay_tickets(spark, tickets_df, tmp_path / "in", make_job)
    assert_same_frames(
        result_df, model.score(customers_df, tickets_df).drop("features")
    )


def test_requests_are_scored_once_and_restart_loads_latest_model(
    spark, model, tmp_path
):
    landing_dir, model_dir, job_dir = (
        f"{tmp_path}/{name}" for name in ("in", "model", "job")
    )
    model.save(spark, model_dir)
    append_to_landing(
        make_requests_table(
            spark,
            make_request(1, VALID_RECORDS),
            make_request(1, VALID_RECORDS),
            make_request(2, None),
        ),
        landing_dir,
    )
    job = RequestScoringStream(spark, model_dir, job_dir)
    crash_after_writing(job, stream_requests(spark, landing_dir))

    replace(model, classifier=model.classifier.first_trees(1)).save(spark, model_dir)
    append_to_landing(
        make_requests_table(
            spark, make_request(1, VALID_RECORDS), make_request(3, VALID_RECORDS)
        ),
        landing_dir,
    )
    job = RequestScoringStream(spark, model_dir, job_dir)
    job.catch_up(stream_requests(spark, landing_dir))

    responses = collect_by_key(job.read(), "request_id")
    assert {
        key: (row.model_version, row.error, row.customers)
        for key, row in responses.items()
    } == {
        1: (1, None, 2),
        2: (1, "bad_json", None),
        3: (2, None, 2),
    }
    assert responses[1].probabilities != responses[3].probabilities


def test_health_counts_each_request_once(spark, model, tmp_path):
    def make_job():
        return RequestHealthStream(spark, model.schema, f"{tmp_path}/job")

    landing_dir = f"{tmp_path}/in"
    append_to_landing(
        make_requests_table(
            spark, make_request(1, VALID_RECORDS), make_request(2, "", caller=None)
        ),
        landing_dir,
    )
    crash_after_writing(make_job(), stream_requests(spark, landing_dir))
    next_batch = [
        make_request(1, VALID_RECORDS),
        make_request(3, VALID_RECORDS),
        make_request(2, "", caller=None),
    ]
    append_to_landing(make_requests_table(spark, *next_batch), landing_dir)
    make_job().catch_up(stream_requests(spark, landing_dir))
    day = date(2025, 8, 26)
    assert_same_rows(
        make_job().read().collect(),
        [(day, "desk", 3, 2, 0, 4, 2), (day, None, 2, 1, 1, 0, 0)],
    )


def test_requests_are_deduplicated_when_batch_fails_before_write(
    spark, model, tmp_path
):
    def make_job():
        return RequestHealthStream(spark, model.schema, f"{tmp_path}/job")

    landing_dir = f"{tmp_path}/in"
    append_to_landing(
        make_requests_table(spark, make_request(1, VALID_RECORDS)), landing_dir
    )
    make_job().catch_up(stream_requests(spark, landing_dir))
    for request_id in (2, 3):
        append_to_landing(
            make_requests_table(
                spark,
                make_request(1, VALID_RECORDS),
                make_request(request_id, VALID_RECORDS),
            ),
            landing_dir,
        )
    noop_job = make_job()
    noop_job.write = lambda batch_df, batch_no: None
    crash_after_writing(
        noop_job, stream_requests(spark, landing_dir, files_per_batch=1)
    )
    make_job().catch_up(stream_requests(spark, landing_dir, files_per_batch=1))
    assert make_job().counts.applied() == [0, 1, 2]
    assert make_job().read().collect() == [(date(2025, 8, 26), "desk", 5, 3, 0, 6, 3)]


def test_each_export_file_is_loaded_once(spark, tmp_path):
    def write_export_file(name, *lines):
        (landing_dir / name).write_text("\n".join([TICKETS_EXPORT.header, *lines]))

    landing_dir = tmp_path / "in"
    landing_dir.mkdir()
    # Synthetic records; the last one is intentionally malformed.
    write_export_file("a.csv", "1,1,2025-03-01", "1,1,2025-01-01", "draft,1,2020-01-01")
    crash_after_writing(
        TicketExportStream(spark, f"{tmp_path}/job"),
        stream_lines(spark, str(landing_dir)),
    )
    write_export_file("b.csv")
    job = TicketExportStream(spark, f"{tmp_path}/job")
    job.catch_up(stream_lines(spark, str(landing_dir)))

    assert sorted((row.file_name[-5:], *row[1:]) for row in job.read().collect()) == [
        ("a.csv", 2, 1, datetime(2025, 1, 1), datetime(2025, 3, 1)),
        ("b.csv", 0, 0, None, None),
    ]
    assert (job.tickets.read().count(), job.quarantine.read().count()) == (2, 1)
