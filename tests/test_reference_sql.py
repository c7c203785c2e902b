"""Every query with reference SQL returns the same rows as DuckDB, on normal and odd tables."""

from __future__ import annotations

import importlib
import os

import pytest

from compare import diff, duck_rows, duck_views, spark_rows

MODULES = [
    "cellguard.plans.cells",
    "cellguard.plans.control",
    "cellguard.plans.updates",
    "cellguard.plans.history",
    "cellguard.plans.jobs",
    "cellguard.plans.arrivals",
    "cellguard.plans.safeguards",
    "cellguard.streaming.queries",
]
TABLES = [
    "migration_config", "table_constraints", "key_column_usage", "crm_customer", "crm_order",
    "order_item", "tb_user", "order_feed", "order_feed_1", "order_feed_2", "order_feed_3", "job_runs", "step_runs",
]


def _cases():
    for m in MODULES:
        mod = importlib.import_module(m)
        for attr in sorted(dir(mod)):
            if attr.endswith("_SQL") and attr.isupper() and not attr.startswith("_"):
                name = attr[:-4].lower()
                if callable(getattr(mod, name, None)):
                    yield pytest.param(m, name, id=name)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,name", list(_cases()))
def test_query_matches_reference_sql(spark, data_root, folder, module, name):
    mod = importlib.import_module(module)
    path = os.path.join(data_root, folder)
    con = duck_views(path, TABLES)
    got = spark_rows(getattr(mod, name)(spark, path))
    want = duck_rows(con, getattr(mod, f"{name.upper()}_SQL"))
    only_spark, only_sql = diff(got, want)
    assert not only_spark and not only_sql, (only_spark, only_sql)
