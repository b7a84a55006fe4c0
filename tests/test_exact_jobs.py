"""Every job with an exact SQL statement returns the same rows as DuckDB on the same tables.

Run on the smallest scale and on the odd tables (nulls, repeated rows and keys).
"""

import pytest

from compare import assert_same, duck
from oracles import EXACT


@pytest.mark.parametrize("name,job,sql", EXACT, ids=[e[0] for e in EXACT])
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_job_matches_sql(spark, scale, name, job, sql):
    from conftest import scale_dir
    root = scale_dir(scale)
    assert_same(job(spark, root), duck(root), sql)
