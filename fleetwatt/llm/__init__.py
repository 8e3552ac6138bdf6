"""Text corpus preprocessing for language model training.

Operators take DataFrames with their documented columns and ignore all others. ``queries`` runs each
operator on a directory of tables. Nothing else in the library depends on this package.
"""

from fleetwatt.session import register_pickle_by_value

register_pickle_by_value(__name__)
