"""Text corpus preprocessing for language model training: cleaning, deduplication, scoring, mixing and tokenization.

Each operator has its own module, and `queries` applies them to a folder of tables. Nothing else in the
library depends on this subpackage.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
