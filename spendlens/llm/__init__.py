"""Text corpus preprocessing for language model training.

Operators take DataFrames. Documents require the columns ``doc_id`` (bigint) and ``text``. Unless
documented otherwise, operators ignore other columns, treat null text as empty and return no rows
for empty input. ``jobs`` applies each operator to a directory of tables.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
