"""Companion products and purchase rhythms against their DuckDB statements, on regular and odd tables."""

from __future__ import annotations

import pytest
from conftest import compare_with_sql, data_dir, odd_dir

from featureforge.plans import shopping_habits as H

CASES = [(H.run_bought_together, H.BOUGHT_TOGETHER_SQL), (H.run_purchase_rhythm, H.PURCHASE_RHYTHM_SQL)]


@pytest.mark.parametrize("folder", [data_dir(), odd_dir()], ids=["regular", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=["together", "rhythm"])
def test_matches_sql(spark, folder, job, sql):
    if folder is None:
        pytest.skip("no table with odd rows")
    compare_with_sql(spark, job, sql, folder)
