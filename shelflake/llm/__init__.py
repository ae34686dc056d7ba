"""Corpus preparation for language model training: cleaning, deduplication, mixing and tokenisation.

A corpus is a DataFrame with an integer ``doc_id`` and a ``text`` column. All operators treat null text as empty,
process texts without truncation, return an empty result for empty input, and ignore extra columns regardless of
their names. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
