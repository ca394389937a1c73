"""Text preprocessing for LLM training: filtering, deduplication, search and packing.

Unless documented otherwise, operators expect an integer ``doc_id`` column and a ``text`` column,
and ignore all other columns regardless of name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
