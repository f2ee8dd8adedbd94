"""Each job with a SQL statement, checked on DuckDB over the small copy of the
tables that carries NULLs, repeated rows and repeated keys."""

import importlib
import os

import pytest

from tests.oracle import compare, duck

MODULES = ["season", "flatten", "rankings", "levels", "timeline", "base", "quality",
           "community", "models", "live", "practice", "standings"]


def _cases():
    cases = []
    for m in MODULES:
        mod = importlib.import_module(f"scoreboard.plans.{m}")
        for name in dir(mod):
            if name.endswith("_SQL") and callable(getattr(mod, name[:-4].lower(), None)):
                cases.append((m, name[:-4].lower()))
    return sorted(cases)


CASES = _cases()


@pytest.fixture(scope="module")
def odd_dir(test_data):
    return os.path.join(test_data, "odd")


@pytest.fixture(scope="module")
def con(odd_dir):
    return duck(odd_dir)


def test_every_module_has_cases():
    assert len(CASES) >= 60


@pytest.mark.parametrize("module,name", CASES)
def test_job_matches_sql_on_odd_rows(spark, con, odd_dir, module, name):
    mod = importlib.import_module(f"scoreboard.plans.{module}")
    df = getattr(mod, name)(spark, odd_dir)
    problems = compare(df, con, getattr(mod, name.upper() + "_SQL"))
    assert not problems, "\n".join(problems)
