"""Every job with reference SQL beside its code returns the rows that SQL returns."""

from __future__ import annotations

import importlib
import pkgutil
from pathlib import Path

import pytest

import bagspark.plans
from oracle import compare, query_sql

PLANS = Path(bagspark.plans.__file__).parent
NAMES = sorted(p.stem for p in PLANS.glob("*.sql"))


def find_job(name: str):
    """The plans function for ``name``: ``<name>_job``, else ``<name>``, defined in plans."""
    modules = [importlib.import_module(f"bagspark.plans.{m.name}") for m in pkgutil.iter_modules([str(PLANS)])]
    for attr in (f"{name}_job", name):
        for module in modules:
            fn = getattr(module, attr, None)
            if fn is not None and getattr(fn, "__module__", None) == module.__name__:
                return fn
    raise LookupError(name)


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_dir, name, scale):
    tables = f"{data_dir}/{scale}"
    compare(find_job(name)(spark, tables), query_sql(name), tables)
