"""Durable outputs: publishing, history backfill and resume, curated snapshot upserts."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import functions as F

from ledgerlens.operators.snapshots import book_snapshots, current_versions
from ledgerlens.plans import curation, history
from ledgerlens.plans.segmentation import SEGMENT_COLUMNS, segment_customers, segment_frame
from ledgerlens.sources.sinks import publish_segments, read_segments


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_publish_replaces_only_its_date(spark, tables_small, scratch):
    target = f"{scratch}/segments"
    latest = segment_customers(tables_small)
    earlier = segment_customers(tables_small, as_of="2025-11-30")
    publish_segments(latest, target)
    publish_segments(earlier, target)
    publish_segments(latest, target)
    table = read_segments(spark, target)
    counts = {r[0]: r[1] for r in table.groupBy("as_of_date").count().collect()}
    n = tables_small.customers.count()
    assert counts == {dt.date(2025, 12, 31): n, dt.date(2025, 11, 30): n}
    assert table.schema == latest.select(*SEGMENT_COLUMNS).schema or \
        [f.dataType for f in table.schema] == [f.dataType for f in latest.schema]
    assert _rows(table.filter(F.col("as_of_date") == "2025-12-31"), ["customer_id", "final_segmentation_priority"]) == \
        _rows(latest, ["customer_id", "final_segmentation_priority"])


def test_backfill_resumes_without_gaps_or_doubles(spark, tables_small, scratch):
    target = f"{scratch}/history"
    dates = history.common_snapshot_dates(tables_small)[-3:]
    first = history.backfill_segment_history(tables_small, target, dates=dates, stop_after=2)
    second = history.backfill_segment_history(tables_small, target, dates=dates)
    again = history.backfill_segment_history(tables_small, target, dates=dates)
    assert first == dates[:2] and second == dates[2:] and again == []
    table = history.read_history(spark, target)
    n = tables_small.customers.count()
    assert {r[0]: r[1] for r in table.groupBy("as_of_date").count().collect()} == {d: n for d in dates}
    direct = segment_frame(tables_small, dates[0])
    assert _rows(table.filter(F.col("as_of_date") == F.lit(dates[0])),
                 ["customer_id", "final_segmentation_priority", "total_relationship_value"]) == \
        _rows(direct, ["customer_id", "final_segmentation_priority", "total_relationship_value"])

    migration = history.segment_migration(table)
    per_date = {r[0]: r[1] for r in migration.groupBy("as_of_date").agg(F.sum("customers")).collect()}
    assert per_date == {d: n for d in dates[1:]}
    balances = history.segment_migration_balances(table)
    assert _rows(balances, ["as_of_date", "from_priority", "to_priority", "customers"]) == \
        _rows(migration, ["as_of_date", "from_priority", "to_priority", "customers"])
    later = table.filter(F.col("as_of_date") == F.lit(dates[2])).agg(F.sum("current_deposit_balance")).first()[0]
    moved = balances.filter(F.col("as_of_date") == F.lit(dates[2])).agg(F.sum("deposit_balance")).first()[0]
    assert moved == later

    rows = {(r[0], r[1]): r[2] for r in table.select(
        "as_of_date", "customer_id", "final_segmentation_priority").collect()}
    expected = sorted((c, rows[(dates[1], c)], p) for (d, c), p in rows.items()
                      if d == dates[2] and rows[(dates[1], c)] != p)
    feed = history.segment_change_feed(table).collect()
    assert sorted((r["customer_id"], r["previous_priority"], r["current_priority"]) for r in feed) == expected
    for r in feed:
        assert r["change"] == ("up" if r["current_priority"] < r["previous_priority"] else "down")


def test_upsert_is_order_and_replay_independent(spark, tables_small, scratch):
    expected = _rows(current_versions(book_snapshots(tables_small)), curation.CURATED_COLUMNS)
    stepwise = f"{scratch}/curated-steps"
    curation.upsert_snapshots(tables_small, stepwise, loads_per_step=5, stop_after_steps=2)
    partial = curation.read_curated(spark, stepwise).count()
    curation.upsert_snapshots(tables_small, stepwise, loads_per_step=40)
    replayed = curation.upsert_snapshots(tables_small, stepwise, loads_per_step=40)
    assert 0 < partial < len(expected)
    assert _rows(replayed, curation.CURATED_COLUMNS) == expected
    at_once = curation.upsert_snapshots(tables_small, f"{scratch}/curated-once")
    assert _rows(at_once, curation.CURATED_COLUMNS) == expected


def test_multi_date_plan_matches_single_dates(spark, tables_odd):
    from ledgerlens.plans.segmentation import segment_frame_by_date
    dates = history.common_snapshot_dates(tables_odd)
    picked = [dates[0], dates[len(dates) // 2], dates[-1]]
    together = segment_frame_by_date(tables_odd, picked).select(*SEGMENT_COLUMNS)
    for day in picked:
        alone = segment_frame(tables_odd, day).select(*SEGMENT_COLUMNS)
        assert _rows(together.filter(F.col("as_of_date") == F.lit(day)), SEGMENT_COLUMNS) == \
            _rows(alone, SEGMENT_COLUMNS)


def test_migration_moves_customers_once(spark):
    days = [dt.date(2025, month, 28) for month in (1, 2, 4)]
    rows = [(days[0], 1, 3), (days[1], 1, 2), (days[2], 1, 2), (days[0], 2, 5), (days[2], 2, 4), (days[1], 3, None),
            (days[2], 3, 1), (days[1], 4, 6), (days[1], 4, 7), (days[2], 4, 6), (days[1], None, 1), (days[2], None, 1)]
    table = spark.createDataFrame(rows, "as_of_date date, customer_id long, final_segmentation_priority int")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        moved = history.segment_migration(table)
        plan = moved._jdf.queryExecution().executedPlan().toString()
        found = {tuple(row) for row in moved.collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert found == {(days[1], 3, 2, 1), (days[2], 2, 2, 1), (days[2], None, 1, 1), (days[2], 6, 6, 1), (days[2], 7, 6, 1)}
    assert len(re.findall(r"hashpartitioning\([^)]*customer_id", plan)) == 1
