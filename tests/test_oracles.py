"""Each job with a SQL statement of its result matches that statement, run by DuckDB on the same tables."""

from __future__ import annotations

import pytest

from tickwise.plans import jobs
from tickwise.plans.oracles import ORACLE_SQL

from compare import diff

# Deviations and correlations are accumulated differently by the two engines.
TOLERANT = {"volatility": 1e-12, "return_correlations": 1e-9}


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_job_matches_sql(name, spark, sf01, duck_sf01):
    result = getattr(jobs, name)(spark, sf01)
    expected_cols = [d[0] for d in duck_sf01.sql(ORACLE_SQL[name]).description]
    assert result.columns == expected_cols
    problems = diff(result.collect(), duck_sf01.sql(ORACLE_SQL[name]).fetchall(), rel=TOLERANT.get(name, 0.0))
    assert not problems, "\n".join(problems)
