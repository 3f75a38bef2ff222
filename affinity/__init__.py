"""Relevance, similarity, recommendation and length-of-stay jobs for Apache Spark."""
