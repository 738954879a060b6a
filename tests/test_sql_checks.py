"""Each job with a plain-SQL statement returns the same rows as that SQL on DuckDB."""

import importlib

import pytest

from kitemart.plans.sqltext import package_sql
from tests.compare import assert_same, data_root, duck

PACKAGES = ["warehouse", "ads", "users", "shapes", "quality", "ingest"]
CASES = [(pkg, name) for pkg in PACKAGES for name in sorted(package_sql(f"kitemart.plans.{pkg}"))]


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def scale(request):
    root = data_root(request.param)
    return root, duck(root)


@pytest.mark.parametrize("package,name", CASES, ids=[f"{p}.{n}" for p, n in CASES])
def test_job_matches_sql(spark, scale, package, name):
    root, con = scale
    jobs = importlib.import_module(f"kitemart.plans.{package}.jobs")
    sql = package_sql(f"kitemart.plans.{package}")[name]
    assert_same(getattr(jobs, f"{name}_job")(spark, root), con, sql)
