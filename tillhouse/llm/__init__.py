"""Text corpus preparation for language model training: filtering, deduplication, formatting and encoding.

All operators accept and return DataFrames and follow the same conventions. Unused columns are passed through or
ignored regardless of name, output columns overwrite existing columns of the same name, and empty input produces
empty output. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
