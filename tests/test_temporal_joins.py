"""Tests comparing temporal joins with nested-loop implementations on small random tables."""

from __future__ import annotations

from collections import Counter
from datetime import date, timedelta
from random import Random

import pytest
from pyspark.sql import functions as F

from quartercast.operators.relational import union_by_name
from quartercast.operators.temporal_joins import (
    AsOfDirection,
    Span,
    as_of_join,
    interval_join,
    count_overlaps,
    point_in_interval_join,
)
from tests.support import assert_scalable_plan, make_df

pytestmark = pytest.mark.usefixtures("no_broadcast")


def random_day(rng):
    """Return a date near 1970, where epoch days change sign, or occasionally None or an outlier."""
    if rng.random() < 0.12:
        return rng.choice(
            [None, date(1600, 1, 1), date(2100, 1, 1), date(9999, 12, 31)]
        )
    return date(1969, 11, 1) + timedelta(rng.randrange(130))


def random_intervals(seed, count):
    rng = Random(seed)
    keys = rng.choices([1, 1, 2, None], k=count)
    return [(n, key, random_day(rng), random_day(rng)) for n, key in enumerate(keys)]


def intervals_overlap(left, right):
    if None in (*left, *right) or left[1] != right[1]:
        return False
    return max(left[2], right[2]) <= min(left[3], right[3])


def test_as_of_join_matches_reference_in_all_directions(spark):
    rng = Random(1)
    rows = [(rng.choice([1, 1, 2, 3, None]), random_day(rng)) for _ in range(400)]
    versions = [(rng.choice([1, 2, None]), random_day(rng), n) for n in range(24)]
    versions += [(key, day, n + 100) for key, day, n in versions[:8]] + versions[:3]
    cases = [(direction, None) for direction in AsOfDirection] + [
        (AsOfDirection.EARLIER, 5),
        (AsOfDirection.EARLIER_OR_FIRST, 2),
    ]

    def find_match(key, day, direction, tolerance):
        candidates = [
            v for v in versions if None not in (key, day, v[1]) and v[0] == key
        ]
        offsets = [
            ((since - day).days, -value, since) for _, since, value in candidates
        ]
        offsets = [
            entry
            for entry in offsets
            if tolerance is None or abs(entry[0]) <= tolerance
        ]
        ranked = {
            AsOfDirection.EARLIER: [
                (-days, *rest) for days, *rest in offsets if days <= 0
            ],
            AsOfDirection.LATER: [
                (days, *rest) for days, *rest in offsets if days >= 0
            ],
            AsOfDirection.NEAREST: [
                ((abs(days), days), *rest) for days, *rest in offsets
            ],
            AsOfDirection.EARLIER_OR_FIRST: [
                ((days > 0, abs(days)), *rest) for days, *rest in offsets
            ],
        }[direction]
        return (min(ranked)[2], -min(ranked)[1]) if ranked else (None, None)

    left = make_df(spark, rows, "id long, start date")
    right = make_df(spark, versions, "id long, since date, value long")
    result_df = union_by_name(
        as_of_join(left, right, ["id"], "start", "since", *case).withColumn(
            "case", F.lit(case_id)
        )
        for case_id, case in enumerate(cases)
    )
    expected = (
        (*r, *find_match(*r, *case), n) for n, case in enumerate(cases) for r in rows
    )
    assert Counter(result_df.collect()) == Counter(expected)
    assert_scalable_plan(result_df)
    with pytest.raises(ValueError, match="both sides"):
        as_of_join(right, right, ["id"], "since", "since")


def test_interval_joins_return_each_matching_pair_once(spark):
    left_rows = random_intervals(2, 90)
    right_rows = random_intervals(3, 90) + random_intervals(2, 20)
    left = make_df(spark, left_rows, "a long, id long, a_first date, a_last date")
    right = make_df(spark, right_rows, "b long, id long, b_first date, b_last date")
    span = Span("b_first", "b_last")
    pairs = interval_join(left, right, ["id"], Span("a_first", "a_last"), span).select(
        "a", "b"
    )
    assert Counter(pairs.collect()) == Counter(
        (a[0], b[0]) for a in left_rows for b in right_rows if intervals_overlap(a, b)
    )
    assert_scalable_plan(pairs)
    point_matches = point_in_interval_join(left, right, ["id"], "a_first", span).select(
        "a", "b"
    )
    assert Counter(point_matches.collect()) == Counter(
        (a[0], b[0])
        for a in left_rows
        for b in right_rows
        if intervals_overlap((*a[:3], a[2]), b)
    )


def test_counts_overlaps_without_materializing_pairs(spark):
    spans = random_intervals(4, 150) * 2
    spans_df = make_df(spark, spans, "n long, id long, first date, last date")
    expected = {
        (*s[1:], sum(intervals_overlap(s, o) for o in spans) - 1)
        for s in spans
        if intervals_overlap(s, s)
    }
    skewed_df = spark.range(200_000).selectExpr(
        "id AS n", "7 AS id", "DATE '2026-01-01' AS first", "DATE '2026-01-02' AS last"
    )
    expected.add((7, date(2026, 1, 1), date(2026, 1, 2), 199_999))
    result_df = count_overlaps(spans_df.union(skewed_df), ["id"], Span("first", "last"))
    assert sorted(result_df.collect()) == sorted(expected)
