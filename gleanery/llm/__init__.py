"""Text corpus preprocessing for language model training.

All operators take a DataFrame with `doc_id` and `text` columns and handle edge cases the same way:
null text is treated as empty, rows with a null id are dropped, rows are deduplicated by id (keeping
the lexicographically greatest text), other columns are ignored, and empty input gives empty output.

Task code is pickled by value, so this package does not need to be installed on executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
