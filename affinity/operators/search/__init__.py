"""Scoring targets against weighted queries.

An index has the columns ``(term, target, score)`` and queries have ``(query, term, weight)``. A target's
score for a query is the sum of ``weight * score`` over their shared terms. ``matching`` scores every match.
When there are too many to score, ``pruning`` finds the same top-k results while skipping most matches. It runs
on a ``grid`` of tasks where possible, and ``cells`` implements the per-task search.
"""
