"""Purchase order and supplier upkeep jobs against plain Python over the same rows."""

import datetime as dt
import unicodedata
from collections import defaultdict
from decimal import Decimal

import pytest

from ordermill.operators import purchase_orders as PO
from ordermill.operators import quality as Q
from ordermill.operators import repair as FIX
from ordermill.operators import staging as S
from ordermill.operators import supplier_upkeep as UP
from ordermill.operators.suppliers import ATTRIBUTES, RAW_ATTRIBUTES
from ordermill.plans import jobs
from ordermill.plans import load as L
from ordermill.plans import purchase_order_load as POL
from ordermill.schema import STAGING_CONTENT_COLUMNS, SUPPLIERS
from ordermill.session import materialize
from ordermill.sources.table_set import TableSet
from ordermill.sources.tables import Tables, read_staging, read_table, read_tables
from rows import staging

FOLDERS = pytest.mark.parametrize("folder_name", ["sf0001", "odd"])


def accepted_rows(spark, folder):
    """Accepted staging rows with their cleaned values, by row id."""
    rows = S.accepted(S.prepare(read_staging(spark, folder))).collect()
    return sorted(rows, key=lambda r: r["row_id"])


def total(values):
    stated = [v for v in values if v is not None]
    return sum(stated) if stated else None


def expected_history(rows):
    """Versions per name, from a plain loop over the rows in order of arrival."""
    versions, held = defaultdict(list), {}
    for r in sorted(rows, key=lambda r: (r["received_at"], r["row_id"])):
        name = r["supplier_name"]
        before = held.get(name)
        now = tuple(r[c] if r[c] is not None else (before[i] if before else None) for i, c in enumerate(RAW_ATTRIBUTES))
        if now != before:
            if before:
                versions[name][-1][5] = r["received_at"]
            versions[name].append([*now, r["received_at"], None, 0])
        versions[name][-1][6] += 1
        held[name] = now
    return {(name, i): tuple(v) for name, found in versions.items() for i, v in enumerate(found, start=1)}


@FOLDERS
def test_supplier_history(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    got = {(r[0], r[1]): tuple(r)[2:] for r in jobs.supplier_history(spark, folder).collect()}
    assert got == expected_history(accepted_rows(spark, folder))


def test_history_of_one_supplier_with_returning_and_missing_details(spark):
    # Invented contacts; all rows belong to one name and arrive at two moments only.
    contacts = ["Ann", None, "Bo", "Ann", "", "Ann", None, "Cy"] * 5
    rows = [
        dict(row_id=i, received_at=dt.datetime(2024, 1, 1 + i // 20), supplier_name="Bolt Co", supp_contact_name=c, order_ref="PO1", order_date="06-07-2024")
        for i, c in enumerate(contacts)
    ]
    accepted = S.accepted(S.prepare(staging(spark, rows)))
    got = {(r[0], r[1]): tuple(r)[2:] for r in UP.supplier_history(accepted).collect()}
    assert got == expected_history(accepted.collect())
    assert UP.supplier_history(accepted.limit(0)).count() == 0


@FOLDERS
def test_refresh_suppliers(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    known = read_table(spark, folder, "suppliers").collect()
    holders = defaultdict(int)
    for s in known:
        holders[s["supplier_name"]] += 1
    newest = defaultdict(dict)
    for r in sorted(accepted_rows(spark, folder), key=lambda r: (r["received_at"], r["row_id"])):
        found = newest[r["supplier_name"]]
        for target, source in (("contact_name", "supp_contact_name"), ("contact_number", "supp_contact_number"), ("email", "supp_email")):
            if r[source] is not None:
                found[target] = r[source]
        if any(r[c] is not None for c in ("address", "town", "country")):
            found.update({c: r[c] for c in ("address", "town", "country")})
    expected = {}
    for s in known:
        new = newest.get(s["supplier_name"], {}) if holders[s["supplier_name"]] == 1 else {}
        after = {c: new.get(c, s[c]) for c in ATTRIBUTES}
        expected[s["supplier_id"]] = (s["supplier_name"], *after.values(), [c for c in ATTRIBUTES if after[c] != s[c]])
    refreshed = jobs.refresh_suppliers(spark, folder)
    assert {r[0]: tuple(r)[1:] for r in refreshed.collect()} == expected
    again = UP.refreshed_suppliers(refreshed.drop("changed"), S.accepted(S.prepare(read_staging(spark, folder))))
    assert again.where("size(changed) > 0").count() == 0


@FOLDERS
def test_consolidate_suppliers(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    groups = defaultdict(list)
    for s in read_table(spark, folder, "suppliers").collect():
        key = " ".join(unicodedata.normalize("NFKC", s["supplier_name"]).casefold().split())
        groups[key or s["supplier_id"]].append(s)
    totals = defaultdict(list)
    for o in read_table(spark, folder, "orders").collect():
        totals[o["supplier_id"]].append(o["order_total_amount"])
    expected = {}
    for members in groups.values():
        first, *others = sorted(members, key=lambda s: s["supplier_id"])
        amounts = [a for s in members for a in totals[s["supplier_id"]]]
        expected[first["supplier_id"]] = (*tuple(first)[1:], [s["supplier_id"] for s in others], len(amounts), total(amounts))
    assert {r[0]: tuple(r)[1:] for r in jobs.consolidate_suppliers(spark, folder).collect()} == expected


def test_blank_supplier_names_stay_apart_and_orders_keep_their_values(spark, odd):
    rows = [(i, n, None, None, None, None, None, None) for i, n in ((1, " "), (2, ""), (3, "A  b"), (4, "a B"), (5, " "))]
    orders = read_table(spark, odd, "orders")
    suppliers, moved = UP.merged_suppliers(spark.createDataFrame(rows, SUPPLIERS), orders)
    assert {r["supplier_id"]: r["merged_ids"] for r in suppliers.collect()} == {1: [], 2: [], 3: [4], 5: []}
    assert moved.drop("supplier_id").exceptAll(orders.drop("supplier_id")).isEmpty() and moved.count() == orders.count()


@FOLDERS
def test_documents_hold_every_row(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    t = read_tables(spark, folder)
    documents = jobs.purchase_order_documents(spark, folder).collect()
    keys = [tuple(d[c] for c in PO.PURCHASE_ORDER) for d in documents]
    assert len(keys) == len(set(keys))
    orders = t.orders.collect()
    lines = {(*k[:5], *line) for k, d in zip(keys, documents) for line in d["lines"]}
    assert lines == {(*[o[c] for c in PO.PURCHASE_ORDER], o["order_id"], o["order_description"]) for o in orders}
    known = {o["order_id"] for o in orders}
    for name, rows in (("items", t.order_items), ("invoices", t.invoices)):
        stored = [tuple(x) for d in documents for x in d[name]]
        assert len(stored) == len(set(stored))
        assert set(stored) == {tuple(r) for r in rows.collect() if r["order_id"] in known}
        assert all([x[0] for x in d[name]] == sorted(x[0] for x in d[name]) for d in documents)
    names = {s["supplier_id"]: tuple(s[c] for c in PO.DOCUMENT_SUPPLIER) for s in t.suppliers.collect()}
    assert all(tuple(d[c] for c in PO.DOCUMENT_SUPPLIER) == names.get(d["supplier_id"], (None,) * 4) for d in documents)


@FOLDERS
def test_repaired_tables_pass_the_key_checks(spark, request, folder_name):
    tables = read_tables(spark, request.getfixturevalue(folder_name))
    repaired = Tables(**{t: df.where("not set_aside").drop("set_aside") for t, df in FIX.repaired_tables(tables).items()})
    assert Q.check_keys(repaired).count() == 0
    again = FIX.repair_summary(repaired, FIX.repaired_tables(repaired)).collect()
    assert all(r["rows_read"] == r["rows_kept"] for r in again)


@FOLDERS
def test_migrate_purchase_orders(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    seen, orders = set(), {}
    for r in accepted_rows(spark, folder):
        content = tuple(r[c] for c in STAGING_CONTENT_COLUMNS)
        if content not in seen:
            seen.add(content)
            key = tuple(r[c] for c in ("supplier_name", "clean_order_ref", "order_day", "order_total", "order_status"))
            orders.setdefault(key, []).append(r)
    expected = []
    for number, (key, rows) in enumerate(orders.items(), start=1):
        items = [r["line_amount"] for r in rows if r["line_amount"] is not None]
        invoices = [r["invoice_value"] for r in rows if r["invoice_reference"] is not None]
        expected.append((number, *key, len(rows), len(items), total(items), len(invoices), total(invoices)))
    assert sorted(tuple(r) for r in jobs.migrate_purchase_orders(spark, folder).collect()) == expected


def test_two_feeds_load_every_row_once(spark, sf0001):
    expected = defaultdict(lambda: [0, 0, 0, []])
    for r in accepted_rows(spark, sf0001):
        counts = expected[r["supplier_name"]]
        counts[0] += 1
        counts[1] += r["line_amount"] is not None
        counts[2] += r["invoice_reference"] is not None
        counts[3].append(r["order_total"])
    got = {r[0]: tuple(r)[1:] for r in jobs.stream_backfill_and_live(spark, sf0001).collect()}
    assert got == {name: (*c[:3], total(c[3])) for name, c in expected.items()}


def test_ageing_on_another_day(spark, odd):
    t = read_tables(spark, odd)
    on = dt.date(2023, 6, 30)
    invoices = {r["invoice_id"]: r for r in t.invoices.collect()}.values()
    known = {r["supplier_id"] for r in t.suppliers.collect()}
    supplier = {r["order_id"]: r["supplier_id"] for r in t.orders.collect()}
    expected = defaultdict(Decimal)
    for r in invoices:
        owner = supplier.get(r["order_id"])
        if owner in known and r["invoice_status"] == "Pending" and (r["invoice_date"] is None or r["invoice_date"] <= on):
            expected[owner] += r["invoice_amount"] or 0
    rows = jobs.payables_ageing(spark, odd, on).collect()
    assert {r["supplier_id"]: r["amount_pending"] for r in rows} == expected
    assert all(sum(r[c] for c in (*PO.AGE_BANDS, "undated")) == r["amount_pending"] for r in rows)


def test_tables_published_together_replace_the_last_version(spark, tmp_path):
    tables = TableSet(spark, str(tmp_path / "set"))
    with pytest.raises(FileNotFoundError):
        tables.read("a")
    for value in (1, 2):
        df = spark.range(value)
        tables.publish({"a": df, "b": df})
    broken = spark.range(3).selectExpr("assert_true(id < 0) AS id")
    with pytest.raises(Exception, match="is not true"):
        tables.publish({"a": spark.range(3), "b": broken.selectExpr("cast(id AS string) AS id")})
    assert (tables.read("a").count(), tables.read("b").count()) == (2, 2)


def test_a_purchase_order_load_stores_texts_only_twice(spark, sf0001, monkeypatch):
    """Once cleaned and once with their ids; deciding which lines belong together moves digests."""
    stored = []

    def watched(df, purpose):
        stored.append("order_description" in df.columns)
        return materialize(df, purpose)

    for module in (L, POL):
        monkeypatch.setattr(module, "materialize", watched)
    POL.purchase_order_tables(read_staging(spark, sf0001))
    assert sum(stored) == 2


def test_lines_sent_again_and_lines_that_differ_in_a_missing_value(spark):
    line = dict(supplier_name="Bolt Co", order_ref="PO1", order_date="06-07-2024", order_line_amount="5")
    rows = [dict(line, row_id=1, order_status="a"), dict(line, row_id=2, order_status="a"), dict(line, row_id=3)]
    rows += [dict(line, row_id=4, order_description="a"), dict(line, row_id=5, invoice_reference="a")]
    tables = POL.purchase_order_tables(staging(spark, rows))
    assert {(r["row_id"], r["order_id"]) for r in tables["order_rows"].collect()} == {(1, 1), (3, 2), (4, 2), (5, 2)}
    assert [r["order_id"] for r in tables["invoices"].collect()] == [2]
