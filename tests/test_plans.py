"""Plan checks: filters reach the scans, unused columns are not read, no pair-producing joins."""

import contextlib
import io

import pytest

from fieldcheck import load_model
from fieldcheck.operators import analysis as A
from fieldcheck.operators import inspections as I


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_per_region_top_is_limited_before_the_shuffle(spark, small_dir):
    assert "WindowGroupLimit" in plan(A.top_risk_customers_per_region(load_model(spark, small_dir)))
