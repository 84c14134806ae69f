"""The evaluation of recommendations: hits counted by hand, bestsellers by SQL, and no look ahead."""

from __future__ import annotations

import pandas as pd
import pytest

from tests.conftest import assert_same_rows, duck_query
from tillroll.plans import baskets

BOUGHT = "customer_id long, stock_code string"


def test_bestsellers_match_sql_and_the_model_finds_something(spark, odd_dir):
    found = baskets.recommender_evaluation(spark, odd_dir)
    assert_same_rows(found.select("n_customers", "popular_precision", "popular_hit_rate"),
                     duck_query(odd_dir, baskets.BESTSELLER_EVALUATION_SQL))
    assert found.first().model_hit_rate > 0
