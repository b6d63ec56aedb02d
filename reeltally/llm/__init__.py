"""Text corpus preprocessing for language model training.

Operators take DataFrames with the columns listed in their docstrings, usually ``doc_id`` and ``text``. They
select those columns first, so extra columns never cause name collisions. ``queries`` applies the operators to
the tables in a data directory. Nothing else in the library depends on this package.
"""

from reeltally.session import register_pickle_by_value

register_pickle_by_value(__name__)
