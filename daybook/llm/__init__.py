"""Text corpus preprocessing for language model training: filtering, deduplication, redaction and encoding.

Operators select only the columns they need, so extra input columns never cause name collisions. Null text is
always treated as an empty string. Nothing else in Daybook depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors only need the third-party libraries installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
