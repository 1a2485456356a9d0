"""Every job that has reference SQL returns exactly what the SQL states, on
the small tables and on the copy with nulls, repeats and repeated keys."""

import os

import pytest

from tests.conftest import data_root
from tests.oracle import assert_same
from wordtide.plans import approx, lines, models, reference_sql, reference_sql_names, trends, walks

MODULES = [trends, models, lines, walks, approx]


def _job(name):
    for mod in MODULES:
        if hasattr(mod, name):
            return getattr(mod, name)
    raise KeyError(name)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", reference_sql_names())
def test_job_matches_reference_sql(spark, name, folder):
    data_dir = os.path.join(data_root(), folder)
    assert_same(_job(name)(spark, data_dir), data_dir, reference_sql(name))
