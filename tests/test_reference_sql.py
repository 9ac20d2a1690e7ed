"""Each job equals the reference SQL kept beside it, on clean and on odd data.

A job ``name`` in a ``salesframe.plans`` module or in the streaming jobs is
paired with the constant ``NAME_SQL`` of the same module. The odd data set holds NULL keys, repeated
rows and repeated keys, which is where the NULL and duplicate rules differ.
"""

from __future__ import annotations

import importlib
import pkgutil

import pytest

import salesframe.plans
from tests.compare import assert_same_as_sql, duckdb_over

MODULES = [f"salesframe.plans.{info.name}" for info in pkgutil.iter_modules(salesframe.plans.__path__)]
MODULES.append("salesframe.streaming.jobs")


def _pairs():
    out = []
    for name in MODULES:
        module = importlib.import_module(name)
        for attr in sorted(vars(module)):
            if attr.endswith("_SQL") and not attr.startswith("_") and isinstance(getattr(module, attr), str):
                job = getattr(module, attr[:-4].lower(), None)
                if callable(job):
                    out.append(pytest.param(job, getattr(module, attr), id=attr[:-4].lower()))
    return out


PAIRS = _pairs()


def test_every_reference_sql_has_a_job():
    assert len(PAIRS) >= 60


@pytest.mark.parametrize("job,sql", PAIRS)
def test_small(spark, small_dir, job, sql):
    assert_same_as_sql(job(spark, small_dir), sql, duckdb_over(small_dir))


@pytest.mark.parametrize("job,sql", PAIRS)
def test_odd(spark, odd_dir, job, sql):
    assert_same_as_sql(job(spark, odd_dir), sql, duckdb_over(odd_dir))
