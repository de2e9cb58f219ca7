"""Pure-Python reference allocation rules using exact fractions, favouring clarity over speed."""

from collections import Counter, defaultdict
from decimal import Decimal
from fractions import Fraction
from math import floor


def round_half_up(value: Fraction, scale: int) -> Fraction:
    magnitude = Fraction(floor(abs(value) * 10**scale + Fraction(1, 2)), 10**scale)
    return magnitude if value >= 0 else -magnitude


def to_money(amount: Fraction | None) -> Decimal | None:
    return None if amount is None else Decimal(f"{int(amount * 100)}E-2")


def compute_share(total, weight, weight_sum) -> Fraction | None:
    if total is None or weight is None or not weight_sum:
        return None
    return round_half_up(
        round_half_up(Fraction(total) * Fraction(weight) / Fraction(weight_sum), 7), 2
    )


def by_remainder_to_largest(total, weights) -> list[Fraction | None]:
    weight_sum = sum(Fraction(weight) for weight in weights if weight is not None)
    shares = [compute_share(total, weight, weight_sum) for weight in weights]
    if non_null_indices := [
        index for index, share in enumerate(shares) if share is not None
    ]:
        largest_index = min(
            non_null_indices, key=lambda index: (-abs(shares[index]), index)
        )
        shares[largest_index] += Fraction(total) - sum(
            shares[index] for index in non_null_indices
        )
    return shares


def by_largest_remainders(total, weights) -> list[Fraction]:
    weight_sum = sum(map(Fraction, weights))
    exact_cents = [
        abs(Fraction(total)) * 100 * Fraction(weight) / weight_sum for weight in weights
    ]
    cents = [floor(share) for share in exact_cents]
    indices_by_remainder = sorted(
        range(len(cents)), key=lambda index: cents[index] - exact_cents[index]
    )
    for index in indices_by_remainder[: int(sum(exact_cents)) - sum(cents)]:
        cents[index] += 1
    return [Fraction(share if total >= 0 else -share, 100) for share in cents]


def compute_capped_fractions(weights, cap) -> list[Fraction]:
    """Iteratively cap shares above the limit and redistribute the excess to uncapped shares."""
    weights, limit, capped_indices = (
        list(map(Fraction, weights)),
        Fraction(cap) / len(weights),
        set(),
    )
    while True:
        uncapped_weight = sum(
            weight
            for index, weight in enumerate(weights)
            if index not in capped_indices
        )
        share_per_weight = (1 - limit * len(capped_indices)) / uncapped_weight
        over_limit_indices = {
            index
            for index, weight in enumerate(weights)
            if share_per_weight * weight > limit
        }
        if over_limit_indices <= capped_indices:
            return [min(limit, share_per_weight * weight) for weight in weights]
        capped_indices |= over_limit_indices


def allocation(events, totals: dict, rule=by_remainder_to_largest) -> Counter:
    """The bag of ``(id, event_time, group_no, weight, value)`` that ``rule`` leads to."""
    events_by_group = defaultdict(list)
    for event in sorted(events, key=_event_sort_key):
        events_by_group[event[2]].append(event)
    return Counter(
        (*event, to_money(value))
        for group, rows in events_by_group.items()
        if group in totals
        for event, value in zip(rows, rule(totals[group], [row[3] for row in rows]))
    )


def _event_sort_key(event) -> list:
    event_id, event_time, _, weight = event
    return [(value is not None, value) for value in (event_time, event_id, weight)]
