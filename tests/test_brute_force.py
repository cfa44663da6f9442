"""Jobs without a DuckDB statement, checked against plain Python over the same tables."""

import unicodedata
from collections import defaultdict
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from ordermill.plans import jobs


@pytest.mark.parametrize("folder_name", ["sf0001", "odd"])
def test_supplier_name_variants(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    names = pq.read_table(Path(folder) / "po_staging.parquet", columns=["supplier_name"]).column(0).to_pylist()
    spellings, rows = defaultdict(set), defaultdict(int)
    for n in names:
        if n:
            key = " ".join(unicodedata.normalize("NFKC", n).casefold().split())
            spellings[key].add(n)
            rows[key] += 1
    expected = {k: (sorted(v), rows[k]) for k, v in spellings.items() if len(v) > 1}
    got = {r["name_key"]: (r["spellings"], r["rows"]) for r in jobs.supplier_name_variants(spark, folder).collect()}
    assert got == expected


@pytest.mark.parametrize("folder_name", ["sf0001", "sf001", "odd"])
def test_approx_median_is_within_one_percent_of_the_middle_rank(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    totals = [v for v in pq.read_table(Path(folder) / "po_orders.parquet", columns=["order_total_amount"]).column(0).to_pylist() if v is not None]
    row = jobs.approx_median_order_total(spark, folder).first()
    n = len(totals)
    assert row["total_count"] == n
    m = row["approx_median"]
    below = sum(v < m for v in totals)
    upto = sum(v <= m for v in totals)
    assert m in set(totals)
    assert below <= (n + 1) / 2 + 0.01 * n and upto >= (n + 1) / 2 - 0.01 * n
