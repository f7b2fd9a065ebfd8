from dataclasses import replace
from datetime import date

import pytest

from staycast import Lookback
from staycast.jobs.incremental import ScoreTable, TicketSummaryTable
from staycast.plans.inputs import read_scoring_tables
from tests.builders import collect_by_key, make_ticket, make_tickets_table


def test_merge_is_idempotent_and_weights_tickets_equally(spark, tmp_path):
    def open_table(**options):
        return TicketSummaryTable(spark, str(tmp_path), by_category=True, **options)

    old_ticket = make_ticket(3, 1, "2020-01-01", "Add.Ons", 5.0)
    first_load = make_tickets_table(
        spark,
        make_ticket(1, 1, hours=1.0),
        make_ticket(2, 2, category=None, hours=None),
    )
    second_load = make_tickets_table(
        spark,
        old_ticket,
        old_ticket,
        old_ticket,
        make_ticket(4, None),
        make_ticket(5, 3),
    )
    for load_no, load in (
        (1, first_load),
        (2, second_load),
        (2, second_load),
        (1, first_load),
    ):
        open_table().merge(load, load_no)
    assert sorted(open_table().read().collect()) == [
        (1, 4, 4.0, 0, 1, ["Add.Ons", "Billing"], [3, 1], 1, 2),
        (2, 1, None, 0, 1, [], [], 1, 1),
        (3, 1, 1.0, 0, 1, ["Billing"], [1], 2, 2),
    ]
    assert open_table().table.applied() == [1, 2]
    with pytest.raises(ValueError, match="was built with"):
        open_table(lookback=Lookback(date(2025, 9, 1))).merge(second_load, 3)


def test_refresh_rescores_only_customers_with_new_tickets(
    spark, small_dir, model, tmp_path
):
    """The refresh ignores a newer model version saved after the full scoring run."""
    customers, tickets = read_scoring_tables(spark, small_dir)
    paths = f"{tmp_path}/scores", f"{tmp_path}/model"
    model.save(spark, paths[1])
    table = ScoreTable(spark, *paths)
    table.score_all(customers, tickets.filter("loaded_at < '2025-08-18'"), run_no=1)
    before = collect_by_key(table.read(), "row_id")
    replace(model, classifier=model.classifier.first_trees(1)).save(spark, paths[1])
    table = ScoreTable(spark, *paths)
    for _ in range(2):
        table.refresh(customers, tickets, date(2025, 8, 18), run_no=2)

    after = collect_by_key(table.read(), "row_id")
    full_scores = collect_by_key(model.score(customers, tickets), "row_id")
    changed_ids = {
        row.customerid for row in tickets.filter("loaded_at >= '2025-08-18'").collect()
    }
    assert after.keys() == full_scores.keys()
    assert {row.run_no for row in after.values()} == {1, 2}
    for row_id, row in after.items():
        assert row.probability == full_scores[row_id].probability
        is_rescored = row.customerid in changed_ids - {None}
        expected = (2, before[row_id].probability) if is_rescored else (1, None)
        assert (row.run_no, row.previous_probability) == expected
