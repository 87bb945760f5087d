"""Every job that has reference SQL agrees with DuckDB, on a sample and on the odd tables."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows, data_dir, duck_for
from marquee.plans import curation, dataset, features, quality, reports, training

MODULES = (curation, features, reports, quality, dataset, training)


def reference_pairs():
    pairs = []
    for mod in MODULES:
        for name in dir(mod):
            if name.endswith("_SQL") and not name.startswith("_"):
                job = name[:-4].lower()
                if hasattr(mod, job):
                    pairs.append((mod.__name__.rsplit(".", 1)[1], job))
    return sorted(pairs)


PAIRS = reference_pairs()


def _run(spark, module: str, job: str, folder: str):
    mod = next(m for m in MODULES if m.__name__.endswith("." + module))
    expected = duck_for(folder).execute(getattr(mod, job.upper() + "_SQL")).df()
    actual = getattr(mod, job)(spark, folder).toPandas()
    assert_same_rows(actual, expected)


def test_pairs_found():
    assert len(PAIRS) >= 45


@pytest.mark.parametrize("module,job", PAIRS)
def test_sample(spark, module, job):
    _run(spark, module, job, data_dir("sf0.001"))


@pytest.mark.parametrize("module,job", PAIRS)
def test_odd_tables(spark, module, job):
    _run(spark, module, job, data_dir("odd"))
