"""Revenue per seller against its SQL statement."""

from __future__ import annotations

import pytest

from conftest import data_dir, duck_rows, duck_views, spark_rows
from orderlake.plans import gold, jobs


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_seller_revenue_equals_sql(spark, folder):
    found = jobs.seller_revenue(spark, data_dir(folder))
    columns, rows = duck_rows(duck_views(data_dir(folder)), gold.SELLER_REVENUE_SQL)
    assert found.columns == columns and spark_rows(found) == rows
