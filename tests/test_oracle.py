"""Every query with reference SQL returns what that SQL returns.

The reference SQL is independent DuckDB code over the same landed tables, so
agreement checks the Spark plans end to end, on the small scale and on the
copy with nulls, repeated rows and repeated keys.
"""

import os

import pytest

from martwright.plans import jobs
from martwright.plans.oracle import ORACLE_SQL
from tests.helpers import assert_same_rows, duck

NAMES = sorted(n for n in ORACLE_SQL if hasattr(jobs, n))
FOLDERS = ("sf0.001", "odd")


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", NAMES)
def test_query_matches_reference_sql(spark, data_dir, name, folder):
    base = os.path.join(data_dir, folder)
    if not os.path.isdir(base):
        pytest.skip(f"no {folder} tables")
    expected = duck(base).execute(ORACLE_SQL[name]).df()
    assert_same_rows(getattr(jobs, name)(spark, base), expected)
