"""Sparse matrix multiplication for similarity and search: a many-to-many join, aggregated per key pair.

``plan`` partitions the work across the cluster, and ``kernel`` implements the per-task computation.
"""
