"""Operators that turn a raw text corpus into training data for language models.

Documents are rows with an integer ``doc_id`` and a ``text`` column. Words are delimited by ASCII whitespace.
"""

import sys

from pyspark import cloudpickle

# Pickle by value so executors need numpy, pandas, pyarrow and regex installed, but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
