"""Physical-plan properties of the flagship: pushdown, no Python evaluation, one scan per input."""

from __future__ import annotations

import contextlib
import io
import re

from ledgerlens.operators import features, quality
from ledgerlens.operators.snapshots import resolve_as_of
from ledgerlens.plans import history
from ledgerlens.plans.segmentation import SEGMENT_COLUMNS, segment_frame, segment_frame_by_date


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_flagship_plan(spark, tables_small):
    as_of = resolve_as_of(tables_small)
    frame = segment_frame(tables_small, as_of).select(*SEGMENT_COLUMNS)
    frame.collect()
    plan = _plan(frame)
    pushed = [line for line in plan.splitlines() if "PushedFilters" in line]
    assert sum(f"EqualTo(snapshot_date,{as_of.isoformat()})" in line for line in pushed) == 2
    assert "EvalPython" not in plan
    scans = re.findall(r"^\(\d+\) Scan parquet", plan, flags=re.M)
    assert len(scans) == 6  # the product catalogue included
    assert "isFinalPlan=true" in plan and "codegen id" in plan


def test_gaps_do_not_gather_a_book_in_one_task(spark, tables_small):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert "BroadcastHashJoin" in _plan(quality.snapshot_gaps(tables_small))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_snapshot_checks_use_more_tasks_for_more_rows(tables_small, monkeypatch):
    monkeypatch.setattr(quality, "ROWS_PER_TASK", 100)
    tasks = tables_small.loan_snapshots.count() // 100 + 1
    plan = _plan(quality.snapshot_checks("loan_snapshots", tables_small.loan_snapshots, tables_small.loan_accounts))
    assert re.search(rf"hashpartitioning\(account_id#\d+L, {tasks}\), REPARTITION_BY_NUM", plan)


def test_labels_of_several_dates_are_not_shuffled(tables_small):
    frame = segment_frame_by_date(tables_small, [resolve_as_of(tables_small)], gathered=True).select(*SEGMENT_COLUMNS)
    moved = [part for part in _plan(frame).split("\n\n") if "REBALANCE_PARTITIONS" in part]
    assert moved and not any("life_cycle_segment" in part for part in moved)


def test_accounts_and_customers_move_once_for_all_dates(tables_small):
    dates = history.common_snapshot_dates(tables_small)[-3:]
    plan = _plan(segment_frame_by_date(tables_small, dates).select(*SEGMENT_COLUMNS))
    moved = [part for part in plan.split("\n\n") if re.match(r"\s*\(\d+\) Exchange", part)]
    assert moved and not any("as_of_date" in part for part in moved)


def test_customers_with_very_many_accounts_are_summed_alike(tables_small, monkeypatch):
    dates = history.common_snapshot_dates(tables_small)[-2:]

    def rows():
        return sorted(segment_frame_by_date(tables_small, dates).select(*SEGMENT_COLUMNS).collect(), key=lambda row: row[:2])

    plain = rows()
    monkeypatch.setattr(features, "MOST_ACCOUNTS", 3)
    assert 0 < len(features.crowded_customers(tables_small.deposit_accounts)) < tables_small.customers.count()
    assert rows() == plain


def test_backfill_moves_rows_to_few_files_only_on_request(tables_small, tmp_path, monkeypatch):
    plans = []
    monkeypatch.setattr(history, "write_date_partitions", lambda rows, target: plans.append(_plan(rows)))
    for few in (False, True):
        history.backfill_segment_history(tables_small, str(tmp_path / str(few)), stop_after=1, few_files=few)
    assert ["REBALANCE_PARTITIONS" in plan for plan in plans] == [False, True]
