"""Prepare text corpora for language-model training: filtering, deduplication, search, tokenization and packing.

Every operator takes a DataFrame of documents with an integer ``doc_id`` column and a ``text`` column. Other
columns may have any name; columns added by an operator replace existing columns of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
