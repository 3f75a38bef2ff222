"""Jaccard similarity between entities represented as sets, such as movies by the users who liked them.

Sets are stored in long format, one row per member, so a set of any size is distributed across the cluster. Start with
``sets.build_sets``, then choose the narrowest operation that fits, since narrower ones compute less:

* ``pairs``: all overlapping pairs, a full similarity matrix, or specified pairs;
* ``strong``: exact search for pairs above a threshold;
* ``nearest``: exact nearest neighbours of each set;
* ``index``: a search index for each set's summed similarity to several others;
* ``minhash``: approximate, high-recall search for pairs above a threshold.

Pairs have the columns ``a`` and ``b`` (the entities), ``i`` and ``u`` (the intersection and union sizes)
and ``ji = i / u``.
"""
