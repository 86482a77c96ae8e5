"""ledgerlens: customer segmentation and portfolio analytics for banking data on Spark.

The library is a set of DataFrame functions. Inputs are the customer master, the two
account books (deposits and loans), their month-end balance snapshots and two small
dimensions (products, branches). The flagship job, :func:`ledgerlens.plans.segmentation.segment_customers`,
computes per-customer features at an as-of date and assigns each customer value,
relationship, product, life-cycle and risk segments plus one of twenty prioritised action
segments. Reports, data-quality checks, history and streaming jobs build on the same frames.
"""

from ledgerlens.config import SegmentationConfig, DEFAULT_CONFIG

__all__ = ["SegmentationConfig", "DEFAULT_CONFIG"]
