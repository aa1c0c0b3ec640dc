"""Each job equals the DuckDB statement of the same result beside its code.

The comparison runs on the small tables with NULLs, repeated rows and
repeated keys, where most edge cases live.
"""

import importlib
import os

import pytest

from churnlens.testing import compare, duckdb_connection

MODULES = ["log_jobs", "score_jobs", "model_jobs", "delivery_jobs", "stream_jobs",
           "retention_jobs"]


def _cases():
    out = []
    for m in MODULES:
        mod = importlib.import_module(f"churnlens.plans.{m}")
        for name in sorted(dir(mod)):
            if name.endswith("_SQL") and not name.startswith("_") and hasattr(mod, name[:-4].lower()):
                out.append(pytest.param(m, name, id=name[:-4].lower()))
    return out


@pytest.fixture(scope="module")
def odd_dir(tables_root):
    path = os.path.join(tables_root, "odd")
    if not os.path.isdir(path):
        path = os.path.join(tables_root, "sf0.001")
    return path


@pytest.fixture(scope="module")
def con(odd_dir):
    return duckdb_connection(odd_dir)


@pytest.mark.parametrize("module,name", _cases())
def test_job_matches_duckdb_sql(spark, con, odd_dir, module, name):
    mod = importlib.import_module(f"churnlens.plans.{module}")
    job = getattr(mod, name[:-4].lower())
    ok, msg = compare(job(spark, odd_dir), con, getattr(mod, name))
    assert ok, msg
