"""Price alerts computed in parallel match a sequential reference implementation."""

import itertools
from fractions import Fraction
from unittest import mock

from hypothesis import given
from hypothesis import strategies as st

from quayhouse.session import temporary_setting
from quayhouse.streaming import alerts, anchors
from quayhouse.streaming.queries import stream_price_alerts
from tests.support import assert_same_rows, read_input_rows

FIVE_PERCENT = Fraction(5, 100)
PRICES = st.integers(90, 125)


def compute_expected_alerts(data_dir):
    valid_ticks = {
        tick["seq"]: tick
        for tick in read_input_rows(data_dir, "crypto_ticks")
        if tick["id"] is not None and tick["last_updated"] and (tick["price"] or 0) > 0
    }
    anchor_by_coin = {}
    last_event_time = {}
    alerts = []
    for tick in sorted(
        valid_ticks.values(), key=lambda t: (t["batch_id"], t["last_updated"], t["seq"])
    ):
        coin = tick["id"]
        event_time = tick["last_updated"]
        price = tick["price"]
        if event_time < last_event_time.get(coin, event_time):
            continue
        last_event_time[coin], anchor_price = event_time, anchor_by_coin.setdefault(
            coin, price
        )
        if 20 * abs(price - anchor_price) >= anchor_price:
            anchor_by_coin[coin] = price
            alert = {
                name: tick[name] for name in ("seq", "id", "last_updated", "price")
            }
            direction = "up" if price > anchor_price else "down"
            alerts.append(
                alert | {"anchor_price": anchor_price, "direction": direction}
            )
    return alerts


def test_alerts_match_sequential_reference(spark, data_dir):
    assert_same_rows(
        stream_price_alerts(spark, data_dir), compute_expected_alerts(data_dir)
    )


def test_alerts_do_not_depend_on_partitioning_or_arrow_batch_size(spark, data_dir):
    with (
        temporary_setting(spark, "spark.quayhouse.hotKeyRows", 30),
        temporary_setting(
            spark, "spark.sql.adaptive.coalescePartitions.enabled", False
        ),
        temporary_setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", 7),
    ):
        assert_same_rows(
            stream_price_alerts(spark, data_dir), compute_expected_alerts(data_dir)
        )


def test_alerts_do_not_depend_on_summary_size_threshold(spark, awkward_dir):
    with (
        temporary_setting(
            spark, "spark.sql.adaptive.coalescePartitions.enabled", False
        ),
        mock.patch.object(alerts, "_SHORT_SUMMARY", 3),
    ):
        assert_same_rows(
            stream_price_alerts(spark, awkward_dir),
            compute_expected_alerts(awkward_dir),
        )


@given(st.lists(PRICES, min_size=1, max_size=60), st.none() | PRICES)
def test_final_anchor_from_slice_summary_matches_sequential_scan(
    prices, initial_anchor
):
    restarts = itertools.repeat(False, len(prices))
    history = anchors.track_anchors(
        prices, restarts, initial_anchor or prices[0], FIVE_PERCENT
    )
    summary = anchors.summarize_slice(prices, FIVE_PERCENT)
    assert (
        anchors.compute_final_anchor(summary, initial_anchor, FIVE_PERCENT)
        == history[-1]
    )


def test_price_change_equal_to_threshold_triggers_alert():
    assert anchors.no_alert_bounds(100, FIVE_PERCENT) == (96, 104)
    assert anchors.no_alert_bounds(101, FIVE_PERCENT) == (96, 106)
    assert anchors.no_alert_bounds(1, FIVE_PERCENT) == (1, 1)
