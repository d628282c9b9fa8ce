"""Every query with reference SQL returns exactly the reference rows."""

import pytest

from jobsift.plans import batch, feed, intake, models, review, streams
from jobsift.reference_sql import sql_files
from tests.compare import duck, duck_rows, spark_rows
from tests.conftest import tables

PLANS = [batch, feed, models, intake, review, streams]
SQL = sql_files()


def plan(name):
    for module in PLANS:
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, name, folder):
    tables_dir = tables(folder)
    got = plan(name)(spark, tables_dir)
    names, want = duck_rows(duck(tables_dir), SQL[name])
    assert got.columns == names
    assert spark_rows(got) == want
