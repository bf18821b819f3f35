"""Text corpus preparation for training: filtering, deduplication, mixing, tokenization and vector search.

A *document* is a row with a `doc_id` and a `text`. Unless an operator states otherwise, null text is
treated as empty, invalid UTF-8 bytes are treated as U+FFFD, null ids sort last, extra columns may
have any name, and empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle the NumPy functions by value with their tasks, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
