"""Order features from earlier orders, and changes of reported figures.  Small orders are
made up for the tests."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest

from tests.compare import compare, duck
from tiffin.plans import restatements
from tiffin.spec import ORDER_SOURCE

START = datetime(2021, 1, 1, 12)


def order(key, hours, status="COMPLETED", price=1, user="U", restaurant="R"):
    placed = None if hours is None else START + timedelta(hours=hours)
    return (placed, status, price, None, key, None, user, restaurant)


@pytest.mark.parametrize("data", ["sf001", "odd"])
@pytest.mark.parametrize("job, sql", [
    (restatements.daily_figure_restatements, restatements.DAILY_FIGURE_RESTATEMENTS_SQL),
])
def test_jobs_match_their_sql(spark, data, job, sql, request):
    folder = request.getfixturevalue(data)
    same, message = compare(job(spark, folder), duck(folder), sql)
    assert same, message


def test_extracts_one_by_one_or_together(spark, scratch):
    orders = spark.createDataFrame([order("a", 0, price=5), order("a", 0, price=5), order("b", 24, "CANCELLED"), order("c", None)], ORDER_SOURCE.schema)
    rows = [
        (1, 100, order("a", 0, price=5)), (2, 100, order("new", 0, price=2)), (3, 100, order("new", 0, price=3)),
        (4, 101, order("b", 24, "completed ", 7)), (5, 101, order("a", 0, price=5)), (6, 102, order("new", 48, price=None)), (7, 102, order("c", None, price=4)),
    ]
    extracts = spark.createDataFrame([(i, START + timedelta(days=e), *row) for i, e, row in rows], f"row_id long, extracted_at timestamp_ntz, {ORDER_SOURCE.ddl()}")
    changes = lambda root: sorted(((r[0] - START).days, r[1] or "", *r[2:]) for r in restatements.stored_changes(spark, root).collect())
    restatements.extend_changes(spark, f"{scratch}/once", orders, extracts)
    expected = [(100, "20210101", 2, 2, 10, 8), (101, "20210102", 1, 1, 0, 7), (102, "", 1, 1, 1, 4), (102, "20210101", 2, 1, 8, 5), (102, "20210103", 0, 1, 0, 0)]
    assert changes(f"{scratch}/once") == expected
    for last in (3, 5, 5, 7, 7):
        restatements.extend_changes(spark, f"{scratch}/stepwise", orders, extracts.where(extracts["row_id"] <= last))
    assert changes(f"{scratch}/stepwise") == expected
