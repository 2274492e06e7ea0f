"""Text corpus preprocessing for language model training.

Operators take DataFrames and read input columns by name, such as ``doc_id`` and ``text``. Those
that pass input columns through overwrite any that share a name with an output column; the rest
ignore unused columns. Extra input columns therefore never cause name collisions.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it doesn't have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
