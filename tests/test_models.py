"""Tests for the models on held-out data and degenerate training data."""

from datetime import timedelta
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from nightmart.feeds import LINEITEM
from nightmart.models.lateness import score_lateness
from nightmart.models.segments import assign_clusters
from nightmart.plans.star import FACT
from tests.building import column, make_df, nth_load_date


@pytest.mark.parametrize("distinct", [1, 2, 5])
def test_few_distinct_customers_get_separate_clusters(spark, distinct):
    rows = [(1, 10.0 ** (i % distinct), 0) for i in range(distinct + 3)]
    clustered = assign_clusters(
        make_df(spark, "order_count long, spend double, idle_days int", rows)
    )
    assert column(clustered.distinct(), "cluster") == list(range(distinct))


def test_near_identical_customers_still_fill_five_clusters(spark):
    rows = [(1, 100 + i / 1000, 0) for i in range(300)] + [(1, 1e9, 0)]
    clustered = assign_clusters(
        make_df(spark, "order_count long, spend double, idle_days int", rows)
    )
    assert set(column(clustered, "cluster")) == set(range(5))


def area_under_curve(predictions):
    late_scores = np.array(
        [row.late_probability for row in predictions if row.is_late is True]
    )
    on_time_scores = np.array(
        [row.late_probability for row in predictions if row.is_late is False]
    )
    return (np.sign(late_scores[:, None] - on_time_scores).mean() + 1) / 2


def make_shipment_row(load_number, mode, commit_days, receipt_days):
    day_offsets = {
        "l_shipdate": 0,
        "l_commitdate": commit_days,
        "l_receiptdate": receipt_days,
    }
    dates = {
        name: nth_load_date(0) + timedelta(days=offset)
        for name, offset in day_offsets.items()
        if offset is not None
    }
    return {"load_date": nth_load_date(load_number), "l_shipmode": mode, **dates}


@pytest.mark.parametrize(
    "cases",
    [
        pytest.param(
            [("SEA", commit_days, 160) for commit_days in range(130, 190)],
            id="long promises",
        ),
        pytest.param(
            [(f"mode {i}", 30, 20 + i % 2 * 20) for i in range(250)], id="many modes"
        ),
    ],
)
def test_lateness_model_handles_long_lead_times_and_high_cardinality_ship_modes(
    spark, cases
):
    line_items = make_df(
        spark,
        LINEITEM.core_schema,
        [
            make_shipment_row(load_number, *case)
            for load_number in (1, 1, 1, 2)
            for case in cases
        ],
    )
    assert (
        area_under_curve(score_lateness(line_items, nth_load_date(2)).collect()) >= 0.99
    )


def test_receipt_date_does_not_leak_into_score(spark):
    training_rows = [
        make_shipment_row(1, "SEA", 5, 20),
        make_shipment_row(1, "AIR", 5, 1),
        make_shipment_row(1, "SEA", 30, 20),
    ]

    def compute_scores(receipt_days):
        scoring_rows = [
            make_shipment_row(2, mode, 5, receipt_days)
            for mode in ("SEA", "AIR", "UNSEEN", None)
        ]
        line_items = make_df(spark, LINEITEM.core_schema, training_rows + scoring_rows)
        return column(score_lateness(line_items, nth_load_date(2)), "late_probability")

    assert compute_scores(receipt_days=None) == pytest.approx(
        compute_scores(receipt_days=99)
    )


def test_single_class_training_data_yields_neutral_probability(spark):
    line_items = make_df(
        spark,
        LINEITEM.core_schema,
        [make_shipment_row(1, "SEA", 5, 20), make_shipment_row(2, "SEA", 5, 1)],
    )
    assert column(score_lateness(line_items, nth_load_date(2)), "late_probability") == [
        0.5
    ]
