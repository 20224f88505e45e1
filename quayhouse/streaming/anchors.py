"""Sequential price alert logic for a single slice of one coin's ticks.

Prices are integers and the threshold is a fraction, so all comparisons are exact.
"""

import bisect
from collections.abc import Iterable, Sequence
from fractions import Fraction


def no_alert_bounds(anchor: int, threshold: Fraction) -> tuple[int, int]:
    """Return the lowest and highest prices that do not trigger an alert against ``anchor``."""
    max_delta = (anchor * threshold.numerator - 1) // threshold.denominator
    return anchor - max_delta, anchor + max_delta


def track_anchors(
    prices: Iterable[int], reset_flags: Iterable[bool], anchor: int, threshold: Fraction
) -> list[int]:
    """Return the anchor after each price. A price flagged as a reset always becomes the anchor."""
    low, high = no_alert_bounds(anchor, threshold)
    history = []
    for price, is_reset in zip(prices, reset_flags, strict=True):
        if is_reset or not low <= price <= high:
            anchor = price
            low, high = no_alert_bounds(anchor, threshold)
        history.append(anchor)
    return history


def summarize_slice(
    prices: Sequence[int], threshold: Fraction
) -> list[tuple[int, int]]:
    """Summarize a slice so that its final anchor can be computed from any initial anchor.

    A slice's first alert can only occur at a new running minimum or maximum. The result has one
    ``(price, final_anchor)`` pair for each such price, in order. All candidate anchors are
    tracked in a single pass and merged when they alert on the same tick.
    """
    extrema_indices, next_alert = [], {}
    candidates: list[tuple[int, int, int]] = []
    running_min = prices[0] + 1
    running_max = prices[0]
    for index, price in enumerate(prices):
        is_candidate = not running_min <= price <= running_max
        if is_candidate:
            extrema_indices.append(index)
            running_min = min(running_min, price)
            running_max = max(running_max, price)
        while candidates and candidates[0][1] < price:
            next_alert[candidates.pop(0)[2]], is_candidate = index, True
        while candidates and candidates[-1][0] > price:
            next_alert[candidates.pop()[2]], is_candidate = index, True
        if is_candidate:
            bisect.insort(candidates, (*no_alert_bounds(price, threshold), index))

    last_alert = {}
    for index in sorted(next_alert, reverse=True):
        last_alert[index] = last_alert.get(next_alert[index], next_alert[index])
    return [
        (prices[index], prices[last_alert.get(index, index)])
        for index in extrema_indices
    ]


def compute_final_anchor(
    summary: Sequence[Sequence[int]], anchor: int | None, threshold: Fraction
) -> int:
    """Return a slice's final anchor, starting from its first price if ``anchor`` is None."""
    if anchor is None:
        return summary[0][1]
    low, high = no_alert_bounds(anchor, threshold)
    return next(
        (final_anchor for price, final_anchor in summary if not low <= price <= high),
        anchor,
    )
