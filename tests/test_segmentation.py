"""Invariants of the segment table and the work list."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerlens.functions import labels as L
from ledgerlens.plans.segmentation import SEGMENT_COLUMNS, customer_worklist, segment_customers


def test_one_row_per_customer_and_labels(spark, tables_odd):
    segments = segment_customers(tables_odd)
    assert segments.count() == tables_odd.customers.count()
    pairs = segments.select("final_segmentation_priority", "final_segmentation").distinct().collect()
    for row in pairs:
        assert L.FINAL_SEGMENT_LABELS[row[0] - 1] == row[1]
    shares = segments.filter(F.col("total_relationship_value") > 0).select(
        F.max(F.abs(F.col("deposit_share") + F.col("loan_share") - 1))).first()[0]
    assert shares is None or shares < 1e-9


def test_worklist_order_and_positions(spark, tables_odd):
    segments = segment_customers(tables_odd)
    rows = customer_worklist(segments).collect()
    assert [r["position"] for r in rows] == list(range(1, len(rows) + 1))

    def order_key(r):
        return (r["final_segmentation_priority"], -r["total_relationship_value"],
                r["risk_score"] is None, -(r["risk_score"] or 0), r["customer_id"])

    assert [order_key(r) for r in rows] == sorted(order_key(r) for r in rows)
