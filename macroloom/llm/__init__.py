"""Operators that prepare text corpora for training language models. Nothing else in the library imports them.

Documents have the columns `doc_id` and `text`. Words are delimited by ASCII whitespace.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
