"""Operators that turn a raw text corpus into training data for language models.

Every operator reads ``doc_id`` (an integer) and ``text``. Null text is treated as empty, and extra
input columns never collide with an operator's internal columns. See ``queries`` for examples.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
