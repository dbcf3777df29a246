"""Text corpus preprocessing for language model training: filtering, deduplication and packing.

Documents are rows with an integer `doc_id` and a string `text`. Row-level operators preserve all
rows and columns and add their own columns, overwriting any with the same name. Cross-document
operators first deduplicate rows by `doc_id`.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
