"""Text corpus preparation for language model training: cleaning, deduplication, search, tokenization and sharding.

Documents are DataFrames with an integer ``doc_id`` and a string ``text``. Spark handles partitioning and shuffles;
within each task, NumPy and Arrow process the data in bounded batches. The rest of the package does not import
this subpackage.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
