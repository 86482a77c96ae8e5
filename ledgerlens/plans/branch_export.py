"""Per-branch work lists for relationship managers.

Branches are heavily skewed (one branch may hold a third of all customers), so the
per-branch position is not a window partitioned by branch: rows are range-sorted by
(branch, work-list order) across all tasks and positions come from per-task offsets
(see :func:`ledgerlens.functions.frames.with_position`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.frames import with_position
from ledgerlens.plans.segmentation import worklist_order
from ledgerlens.sources.sinks import export_branch_worklists


def branch_worklist(segments: DataFrame, branches: DataFrame) -> DataFrame:
    """Every customer once, with its branch, branch name and place in the branch's list."""
    names = branches.select(F.col("branch_code").alias("branch"), "branch_name")
    rows = segments.select("branch", "customer_id", "relationship_manager",
                           "final_segmentation_priority", "final_segmentation",
                           "total_relationship_value", "risk_score")
    ranked = with_position(rows, worklist_order(), "branch_position", partition_by=("branch",))
    return ranked.join(names, "branch", "left").select(
        "branch", "branch_name", "customer_id", "relationship_manager",
        "final_segmentation_priority", "final_segmentation", "branch_position")


def export_branch_worklist(segments: DataFrame, branches: DataFrame, target: str) -> DataFrame:
    """Write one folder per branch under ``target`` and return the exported rows."""
    result = branch_worklist(segments, branches)
    export_branch_worklists(result, target)
    return result
