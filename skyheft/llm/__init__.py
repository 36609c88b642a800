"""Operators that turn raw documents and web pages into training data for language models.

Unless documented otherwise, each operator takes a DataFrame with a ``text`` column and returns one
row per input row, with its output columns added. Input columns pass through unless overwritten by an
output column of the same name. Null text is treated as empty, and IDs may be null or duplicated.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
