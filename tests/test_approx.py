"""Estimating and sampling operators against exact brute-force answers."""

from __future__ import annotations

from collections import Counter

from tillroll.operators import quality, retail as ops
from tillroll.sources import tables


def test_approx_profile_within_five_percent(spark, odd_dir):
    lines = tables.invoice_lines(spark, odd_dir)
    exact = ops.profile_columns(lines).first().asDict()
    approx = ops.approx_profile_columns(lines).first().asDict()
    for col in ("n_invoices", "n_customers", "n_stock_codes", "n_descriptions"):
        assert abs(approx[col] - exact[col]) <= 0.05 * exact[col], col
    for col in exact:
        if not col.startswith("n_") or col in ("n_invoices", "n_customers", "n_stock_codes",
                                                "n_descriptions"):
            continue
        assert approx[col] == exact[col], col


def test_sample_is_repeatable_and_a_sub_multiset(spark, odd_dir):
    lines = tables.invoice_lines(spark, odd_dir)
    a = quality.sample_rows(lines, 25, seed=9).collect()
    b = quality.sample_rows(lines, 25, seed=9).collect()
    assert len(a) == 25 and sorted(map(tuple, a), key=str) == sorted(map(tuple, b), key=str)
    counts = Counter(tuple(r) for r in lines.collect())
    for row, k in Counter(tuple(r) for r in a).items():
        assert counts[row] >= k
    split = quality.sample_rows(lines.repartition(7), 25, seed=9).collect()
    assert sorted(map(tuple, a), key=str) == sorted(map(tuple, split), key=str)
    small = lines.limit(3)
    assert len(quality.sample_rows(small, 10, seed=1).collect()) == 3
