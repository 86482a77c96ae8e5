"""The name index against comparing all names, and the refreshed history against one built anew."""

from __future__ import annotations

import datetime as dt
import random
import unicodedata

from pyspark.sql import functions as F

from ledgerlens.operators import name_search
from ledgerlens.plans import month_end, refresh
from tests.test_hand_worked import DECEMBER, NOVEMBER, _customer, _snapshot, _tables


def _fold(text):
    plain = "".join(c for c in unicodedata.normalize("NFD", text.lower()) if not unicodedata.combining(c))
    return " ".join(plain.replace("đ", "d").split())


def _slips(text, name):
    """The fewest edits that turn ``text`` into some piece of ``name``."""
    row = [0] * (len(name) + 1)
    for letter in text:
        new = [row[0] + 1]
        for i, other in enumerate(name):
            new.append(min(row[i] + (letter != other), row[i + 1] + 1, new[i] + 1))
        row = new
    return min(row)


def test_name_search_equals_comparing_all_names(spark, tables_odd, scratch):
    made_up = [(-1, "Đặng  THỊ\tÁnh"), (-2, "ab"), (-3, None), (-4, ""), (-5, "Ng")]
    customers = tables_odd.customers.select("customer_id", "customer_name").union(
        spark.createDataFrame(made_up, "customer_id bigint, customer_name string"))
    names = [tuple(r) for r in customers.where("customer_name is not null").collect()]
    name_search.build_name_index(customers, scratch)
    chosen = [name[3:14] for _, name in random.Random(2).sample(names, 6) if len(name) > 14]
    texts = [*chosen, "tran thuy", "dang thi anh", "DANG thj anh", "ng", "x", "", "ab", "ab", "không có ai tên này"]
    for slips in (0, 1, 2):
        found = name_search.search_names(spark, scratch, texts, slips).collect()
        expected = {(text, i, name, _slips(_fold(text), _fold(name))) for text in texts if len(_fold(text)) > slips for i, name in names}
        assert sorted(map(tuple, found)) == sorted(row for row in expected if row[3] <= slips)


def _values(frame):
    return sorted(map(tuple, frame.select("as_of_date", "customer_id", *refresh.VALUES).collect()))


def test_refreshed_history_equals_a_new_one(spark, tables_odd, scratch):
    since = dt.datetime(2026, 1, 10)
    refresh.build_history(tables_odd, f"{scratch}/old", since)
    before = {row[:2]: row[2:5] for row in _values(refresh.read_history(spark, f"{scratch}/old"))}
    changes = refresh.refresh_history(tables_odd, f"{scratch}/old").collect()
    refresh.build_history(tables_odd, f"{scratch}/new", dt.datetime(2100, 1, 1))
    after = _values(refresh.read_history(spark, f"{scratch}/new"))
    assert _values(refresh.read_history(spark, f"{scratch}/old")) == after
    differing = {row[:2] for row in after if before.get(row[:2]) != row[2:5]}
    assert {(r.as_of_date, r.customer_id) for r in changes} == differing != set()
    assert all(before[r.as_of_date, r.customer_id] == (r.old_priority, r.old_deposit_balance, r.old_loan_balance) for r in changes)
    assert refresh.refresh_history(tables_odd, f"{scratch}/old").count() == 0
    # The last date is what the month-end run gives.
    as_of = month_end.month_end_segmentation(tables_odd, f"{scratch}/run")
    segments = month_end.read_month_end(spark, f"{scratch}/run", month_end.SEGMENTS, as_of)
    assert _values(segments) == [row for row in after if row[0] == as_of]


def test_refresh_recomputes_only_touched_customers_and_adds_new_dates(spark, scratch):
    accounts = {"deposit_accounts": [{"customer_id": c, "account_id": c} for c in (1, 2)], "loan_accounts": [{"customer_id": 2, "account_id": 9}]}
    early = {"deposit_snapshots": [_snapshot(1, NOVEMBER, "5"), _snapshot(2, NOVEMBER, "6")], "loan_snapshots": [_snapshot(9, NOVEMBER, "3", 1)]}
    tables = _tables(spark, customers=[_customer(1), _customer(2)], **accounts, **early)
    refresh.build_history(tables, scratch, dt.datetime(2025, 12, 5))
    late = {"deposit_snapshots": [*early["deposit_snapshots"], _snapshot(1, NOVEMBER, "8", loaded=dt.datetime(2025, 12, 9)), _snapshot(2, DECEMBER, "7")],
            "loan_snapshots": [*early["loan_snapshots"], _snapshot(9, DECEMBER, "2", 4)]}
    tables = _tables(spark, customers=[_customer(1), _customer(2)], **accounts, **late)
    scope = refresh.touched_customers(tables, refresh.usable_snapshots(tables).where(F.col("loaded_at") > "2025-12-05"), [NOVEMBER], [DECEMBER])
    assert sorted(map(tuple, scope.collect())) == [(NOVEMBER, 1), (DECEMBER, 1), (DECEMBER, 2)]
    rows = refresh.refresh_history(tables, scratch).collect()
    assert sorted((r.as_of_date, r.customer_id, r.old_deposit_balance, r.current_deposit_balance) for r in rows if r.customer_id == 1) == [
        (NOVEMBER, 1, 5, 8), (DECEMBER, 1, None, 0)]
    outcome = refresh.segment_outcomes(refresh.read_history(spark, scratch), months=1).groupBy().sum(
        "customers", "depositors", "withdrew", "borrowers", "defaulted").first()
    assert tuple(outcome) == (2, 2, 1, 1, 1)  # customer 1 took all out, customer 2's loan turned bad
