"""Customer segments and retention: against SQL, and against every possible grouping."""

from __future__ import annotations

import itertools
import random
from collections import defaultdict
from decimal import Decimal

import numpy as np
import pytest

from tests.conftest import assert_same_rows, duck_query
from tillroll.plans import customers as jobs

ACTIVITY = "customer_id long, recency_days int, num_invoices long, amount_spent decimal(38,3)"


@pytest.mark.parametrize("folder", ["odd_dir", "small_dir"])
def test_retention_matches_sql(spark, request, folder):
    data = request.getfixturevalue(folder)
    assert_same_rows(jobs.cohort_retention(spark, data), duck_query(data, jobs.COHORT_RETENTION_SQL))


def test_segments_hold_every_customer_once(spark, odd_dir):
    found = jobs.customer_segments(spark, odd_dir)
    assert_same_rows(found.drop("segment"), duck_query(odd_dir, jobs.CUSTOMER_ACTIVITY_SQL))
    spend = defaultdict(list)
    for r in found.collect():
        spend[r.segment].append(r.amount_spent)
    means = [sum(spend[s]) / len(spend[s]) for s in sorted(spend)]
    assert sorted(spend) == [1, 2, 3, 4] and means == sorted(means, reverse=True)


def features(rows):
    """The features of customers, from their definition."""
    x = np.array([[r[1], np.log(r[2]), np.log1p(max(float(r[3]), 0))] for r in rows])
    spread = x.std(0)
    return np.where(spread > 1e-12, (x - x.mean(0)) / np.where(spread > 1e-12, spread, 1), 0)


def distance(x, groups):
    return sum(((x[m] - x[m].mean(0)) ** 2).sum() for g in set(groups) if (m := np.array(groups) == g).any())
