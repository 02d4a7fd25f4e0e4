"""Text corpus preprocessing for language model training.

Each module contains one operator or a shared helper, and ``queries`` applies the operators to a
folder of tables. Nothing else in the library depends on this package.

Unless documented otherwise, operators preserve input rows and columns and add output columns,
overwriting any with the same name. Other input columns never collide with temporary columns.
Text may be any length, and empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's task code by value so executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
