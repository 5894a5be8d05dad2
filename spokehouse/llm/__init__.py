"""Operators that prepare a text corpus for training language models.

Each operator takes a table with an integer ``doc_id`` and a string ``text`` and ignores any other
columns. Rows with the same ``doc_id`` and ``text`` are treated as one document and all receive that
document's result. A null ``doc_id`` sorts first. Empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
