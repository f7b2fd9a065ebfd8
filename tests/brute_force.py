"""Brute-force reference implementations for verifying the distributed ones."""

from __future__ import annotations

import json
import re
from collections import defaultdict
from datetime import datetime

import numpy as np


def roc_auc(labels, scores):
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    margins = scores[labels == 1][:, None] - scores[labels == 0][None, :]
    return float((margins > 0).mean() + (margins == 0).mean() / 2)


def scored_auc(rows):
    return roc_auc(
        [row["churned"] for row in rows], [row["probability"] for row in rows]
    )


def find_neighbours(row_ids, vectors, k):
    """Return the exact k nearest neighbours as ``(row_id, rank, neighbour_row_id, distance)``."""
    row_ids, vectors = np.asarray(row_ids), np.asarray(vectors, dtype=float)
    neighbours = []
    for i, vector in enumerate(vectors):
        distances = np.sqrt(np.square(vectors - vector).sum(axis=1))
        nearest = [j for j in np.lexsort((row_ids, distances))[: k + 1] if j != i]
        neighbours += [
            (int(row_ids[i]), rank, int(row_ids[j]), float(distances[j]))
            for rank, j in enumerate(nearest[:k], start=1)
        ]
    return neighbours


def isotonic(labels, scores):
    """Map each score to its fitted value using the max-min formula for isotonic regression."""
    groups = defaultdict(list)
    for label, score in zip(labels, scores):
        groups[score].append(label)
    distinct_scores = sorted(groups)
    cum_sums = np.cumsum([0] + [sum(groups[score]) for score in distinct_scores])
    cum_counts = np.cumsum([0] + [len(groups[score]) for score in distinct_scores])
    return {
        score: max(
            (
                (cum_sums[i + 1 :] - cum_sums[start])
                / (cum_counts[i + 1 :] - cum_counts[start])
            ).min()
            for start in range(i + 1)
        )
        for i, score in enumerate(distinct_scores)
    }


def rank_error(sorted_values, estimate, quantile):
    """Return the distance between the rank of ``estimate`` and the target rank of ``quantile``."""
    min_rank = np.searchsorted(sorted_values, estimate, "left") + 1
    max_rank = np.searchsorted(sorted_values, estimate, "right")
    assert min_rank <= max_rank, f"{estimate} does not occur"
    target_rank = quantile * len(sorted_values)
    return max(min_rank - target_rank, target_rank - max_rank, 0)


def _make_converter(*types, read=None, accept=lambda value: True):
    def convert(value):
        if type(value) not in types or not accept(value):
            raise ValueError(value)
        return (read or types[0])(value)

    return convert


_ID = _make_converter(int, accept=lambda value: -(2**63) <= value < 2**63)
_FLAG = _make_converter(int, bool, accept=lambda value: value in (0, 1))
_NUMBER = _make_converter(float, int)
_TEXT = _make_converter(str)
_DATE = _make_converter(
    str,
    read=lambda text: datetime.fromisoformat(text.strip()),
    accept=re.compile(r" *\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):\d\d:\d\d)? *").fullmatch,
)
_MEASURES = ("Tenure_Months", "Monthly_Charge", "Data_Usage_GB", "Account_Balance")
_REQUEST_KEYS = {
    "crm": {
        "CustomerID": _ID,
        "Contract_Type": _TEXT,
        "Recent_Plan_Change": _TEXT,
        "Has_Bundled_Services": _FLAG,
        **dict.fromkeys(_MEASURES, _NUMBER),
    },
    "tickets": {
        "TicketID": _ID,
        "CustomerID": _ID,
        "Date_Created": _DATE,
        "Ticket_Category": _TEXT,
        "Resolution_Time_Hours": _NUMBER,
        "Was_Reopened": _FLAG,
    },
}


def decode_request(payload):
    """Decode a payload into ``(error, crm, tickets)`` using Python's built-in JSON parser."""
    try:
        body = _make_converter(dict)(json.loads(payload, parse_constant=int))
    except (TypeError, ValueError):
        return "bad_json", None, None
    tables = {name: _parse_records(body.get(name)) for name in _REQUEST_KEYS}
    if None in tables.values() or not tables["crm"]:
        return "bad_table", None, None
    for name, converters in _REQUEST_KEYS.items():
        if tables[name] and converters.keys() - set(_MEASURES).union(*tables[name]):
            return "missing_column", None, None
    try:
        return None, *[
            [_convert_record(r, _REQUEST_KEYS[name]) for r in tables[name]]
            for name in tables
        ]
    except ValueError:
        return "bad_value", None, None


def _parse_records(table):
    if isinstance(table, list) and all(isinstance(record, dict) for record in table):
        return table
    if isinstance(table, dict) and all(
        isinstance(column, list) for column in table.values()
    ):
        if len(set(map(len, table.values()))) <= 1:
            return [dict(zip(table, values)) for values in zip(*table.values())]
    return None


def _convert_record(record, converters):
    return tuple(
        (
            None
            if record.get(key) is None and key != "Has_Bundled_Services"
            else convert(record.get(key))
        )
        for key, convert in converters.items()
    )
