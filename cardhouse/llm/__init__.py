"""Operators that turn a raw text corpus into training data for language models.

Documents are rows with an integer ``doc_id`` and a ``text``. Either may be null or duplicated.
Operators that report on documents read only these two columns and return their own schema.
Operators that filter or rewrite documents preserve all input columns, regardless of their names.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
