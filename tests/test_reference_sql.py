"""Every entry point against its reference SQL, on the smallest tables and on the copy
with nulls, repeated rows and repeated keys."""

import os

import pytest

from bourse.plans import catalog
from bourse.plans.reference_sql import REFERENCE_SQL
from compare import bag_diff, duckdb_views

NAMES = sorted(REFERENCE_SQL)


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_entry_point_matches_reference_sql(spark, data_root, tables, name):
    tables_dir = os.path.join(data_root, tables)
    df = getattr(catalog, name)(spark, tables_dir)
    res = duckdb_views(tables_dir).execute(REFERENCE_SQL[name])
    assert [c.lower() for c in df.columns] == [d[0].lower() for d in res.description]
    assert bag_diff([tuple(r) for r in df.collect()], res.fetchall()) == []
