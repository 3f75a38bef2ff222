"""Operators that prepare text for training language models. Nothing else in the library imports this package.

Document operators read an integer ``doc_id`` column and a ``text`` column. Others are ignored regardless of name.
"""

from affinity.plans.parallel import register_pickle_by_value

register_pickle_by_value(__name__)
