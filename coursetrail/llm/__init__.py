"""Text corpus preparation for language model training.

Unless documented otherwise, operators take documents with ``doc_id`` (bigint) and ``text`` columns
and ignore other columns. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need numpy and Arrow but not this library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
