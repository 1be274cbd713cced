"""Every job with reference SQL returns the rows that SQL gives, on two data sets."""

from __future__ import annotations

import pytest

from sparkinfer.plans import calibration, campaign, elections, feeds, funding, outlook
from sparkinfer.plans.reference_sql import BY_QUERY
from tests.compare import assert_same_rows

MODULES = (calibration, campaign, elections, feeds, funding, outlook)


def _job(name: str):
    for module in MODULES:
        fn = getattr(module, name, None)
        if fn is not None:
            return fn
    return None


LIBRARY_JOBS = sorted(n for n in BY_QUERY if _job(n) is not None)


@pytest.mark.parametrize("name", LIBRARY_JOBS)
def test_matches_reference_sql(spark, medium_dir, name):
    assert_same_rows(_job(name)(spark, medium_dir), medium_dir, BY_QUERY[name])


@pytest.mark.parametrize("name", LIBRARY_JOBS)
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, name):
    assert_same_rows(_job(name)(spark, odd_dir), odd_dir, BY_QUERY[name])
