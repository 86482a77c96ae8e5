"""Snapshot streams: results after a restart equal the batch computation."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerlens.operators.snapshots import book_accounts, book_snapshots, current_versions
from ledgerlens.streaming import snapshots as streams


def _land(table, folder, months):
    """Copy the rows loaded in the given months into a landing folder, one file per month."""
    for month in months:
        (table.filter(F.date_format("loaded_at", "yyyy-MM") == month)
         .coalesce(1).write.mode("overwrite").parquet(f"{folder}/month={month}"))


def test_totals_and_alerts_survive_restart(spark, tables_small, scratch):
    deposits, loans = f"{scratch}/landing/deposits", f"{scratch}/landing/loans"
    months = sorted(r[0] for r in tables_small.deposit_snapshots.union(
        tables_small.loan_snapshots.select(*tables_small.deposit_snapshots.columns))
        .select(F.date_format("loaded_at", "yyyy-MM")).distinct().collect())
    loan_rows = tables_small.loan_snapshots
    state = f"{scratch}/state"
    owners = (tables_small.loan_accounts.filter(F.col("account_id").isNotNull() & F.col("customer_id").isNotNull())
              .select("account_id", "customer_id").distinct())
    book_owners = (book_accounts(tables_small).filter(F.col("account_id").isNotNull())
                   .join(tables_small.customers.select("customer_id"), "customer_id", "left_semi")
                   .select("book", "account_id", "customer_id").distinct())
    hooks = [streams.refresh_totals, streams.alert_hook(owners), streams.position_hook(book_owners)]
    half = len(months) // 2
    _land(tables_small.deposit_snapshots, deposits, months[:half])
    _land(loan_rows, loans, months[:half])
    streams.run_snapshot_stream(spark, deposits, loans, state, hooks, max_files_per_trigger=3)
    _land(tables_small.deposit_snapshots, deposits, months[half:])
    _land(loan_rows, loans, months[half:])
    streams.run_snapshot_stream(spark, deposits, loans, state, hooks, max_files_per_trigger=3)

    snaps = book_snapshots(tables_small)
    current = current_versions(snaps)
    expected = (current.groupBy("book", "snapshot_date")
                .agg(F.count(F.lit(1)).alias("accounts"),
                     F.sum(F.coalesce("balance", F.lit(0))).cast("decimal(29,2)").alias("balance"))
                .join(snaps.groupBy("book", "snapshot_date").agg(F.count(F.lit(1)).alias("rows_received")),
                      ["book", "snapshot_date"])
                .select("book", "snapshot_date", "rows_received", "accounts", "balance"))
    got = streams.read_totals(spark, state)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))

    keys = current.withColumn("rows", F.lit(1))
    expected_alerts = streams.debt_group_alerts(keys, owners)
    assert sorted(map(tuple, streams.read_alerts(spark, state).collect())) == \
        sorted(map(tuple, expected_alerts.collect()))
    expected_positions = streams.customer_positions(keys, book_owners)
    assert sorted(map(tuple, streams.read_positions(spark, state).collect())) == \
        sorted(map(tuple, expected_positions.collect()))


def test_positions_upsert_only_touched_buckets(spark, tables_small, scratch, monkeypatch):
    rewrites = []
    original = streams.write_date_partitions

    def counting(df, target, col="as_of_date"):
        rewrites.append(col)
        return original(df, target, col)

    monkeypatch.setattr(streams, "write_date_partitions", counting)
    for name, table in (("deposits", tables_small.deposit_snapshots), ("loans", tables_small.loan_snapshots)):
        months = sorted(r[0] for r in table.select(F.date_format("loaded_at", "yyyy-MM")).distinct().collect())
        _land(table, f"{scratch}/{name}", months)
    owners = (book_accounts(tables_small).filter(F.col("account_id").isNotNull())
              .select("book", "account_id", "customer_id").distinct())
    state = f"{scratch}/state"
    streams.run_snapshot_stream(spark, f"{scratch}/deposits", f"{scratch}/loans", state,
                                [streams.position_hook(owners)], max_files_per_trigger=1)
    assert "bucket" in rewrites
    keys = current_versions(book_snapshots(tables_small)).withColumn("rows", F.lit(1))
    assert sorted(map(tuple, streams.read_positions(spark, state).collect())) == \
        sorted(map(tuple, streams.customer_positions(keys, owners).collect()))
