"""Tests for model explanations on a known rule: monthly customers with high charges churn."""

import pytest

from staycast import BoostedTrees, ChurnModel
from staycast.learning import explanations
from staycast.learning.learners import fit
from staycast.operators.features import build_training_data
from staycast.sources.workspace import materialize
from tests.builders import (
    collect_by_key,
    make_customer,
    make_customers_table,
    make_ticket,
    make_tickets_table,
)

CONTRACT_TYPES = ("Flexi", "Monthly", "TwoYear")


@pytest.fixture(scope="module")
def known(spark):
    profiles = [(CONTRACT_TYPES[i % 3], float(i % 10)) for i in range(600)]
    customers = [
        make_customer(
            i, i, contract, charge=charge, churned=contract == "Monthly" and charge >= 6
        )
        for i, (contract, charge) in enumerate(profiles)
    ]
    data = build_training_data(
        make_customers_table(spark, *customers),
        make_tickets_table(spark, make_ticket(1, 999)),
    )
    train_df = materialize(data.rows)
    return (
        ChurnModel(data.schema, fit(train_df, BoostedTrees(trees=1, max_depth=2))),
        train_df,
    )


def test_split_importance_ranks_used_features_first(spark, known):
    rows = collect_by_key(
        explanations.split_importance(spark, known[0]), "importance_rank"
    )
    assert {rows[1].feature, rows[2].feature} == {
        "monthly_charge",
        "contract_type_Monthly",
    }
    assert rows[1].importance + rows[2].importance == pytest.approx(1)
    unused_indices = [rows[rank].feature_no for rank in range(3, len(rows) + 1)]
    assert unused_indices == sorted(unused_indices)


def test_permutation_reduces_auc_only_for_used_features(known):
    rows = collect_by_key(explanations.permutation_importance(*known), "feature")
    assert sorted(rows) == sorted(known[0].schema.names)
    for name, row in rows.items():
        assert (row.test_rows, row.base_auc) == (600, 1)
        is_used = name in ("monthly_charge", "contract_type_Monthly")
        assert row.auc_drop > 0.2 if is_used else row.auc_drop == 0


def test_partial_dependence_matches_churn_rule(known):
    model, train_df = known
    low, high = sorted(
        {row.probability for row in model.classifier.score(train_df).collect()}
    )
    curves = explanations.partial_dependence(model, train_df).collect()
    assert {row.level_value for row in curves if row.feature == "contract_type"} == set(
        CONTRACT_TYPES
    )
    for row in curves:
        churn_rate = {
            "monthly_charge": ((row.feature_value or 0) >= 6) / 3,
            "contract_type": (row.level_value == "Monthly") * 0.4,
        }.get(row.feature, 0.4 / 3)
        assert row.customers == 600
        assert row.mean_probability == pytest.approx(low + churn_rate * (high - low))
        assert row.change == pytest.approx(
            (churn_rate - 0.4 / 3) * (high - low), abs=1e-12
        )


def test_prediction_reasons_list_both_features_for_churners_only(known):
    model, train_df = known
    customers = collect_by_key(train_df, "row_id")
    scored_df = model.classifier.score(train_df)
    reasons_by_id = collect_by_key(
        explanations.prediction_reasons(model, scored_df, train_df), "row_id"
    )
    assert reasons_by_id.keys() == customers.keys()
    for row_id, row in reasons_by_id.items():
        charge = str(customers[row_id].monthly_charge)
        churn_reasons = {"contract_type": "Monthly", "monthly_charge": charge}
        expected = churn_reasons if customers[row_id].churned else {}
        assert list(zip(row.reasons, row.reason_values)) == list(expected.items())
        assert row.reason_effects == sorted(row.reason_effects, reverse=True)
