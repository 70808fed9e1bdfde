"""Histogram-based regression trees, with histograms aggregated across the cluster by Spark.

Spark ML has no extremely randomised trees, and its gradient boosting supports neither a leaf limit
nor leaf value regularisation. The three model families here share one split-finding algorithm and
one model format: a node table that may be too large for a single machine.
"""
