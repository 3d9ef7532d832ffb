"""Corpus preparation for language-model training: filtering, deduplication, scoring and mixing.

Document operators take a DataFrame with an integer ``doc_id`` and a ``text`` column. They return each
input row once, with their result columns added. Result columns overwrite input columns of the same name,
all other columns pass through, and empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
