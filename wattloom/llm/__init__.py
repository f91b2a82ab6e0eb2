"""Operators that prepare a text corpus for training language models.

All operators take a DataFrame with `doc_id` (a long) and `text`, and follow these conventions:

- Null text is treated as an empty string.
- Reports have one row per input row, so duplicate rows get identical results.
- Rows that share a `doc_id` are distinguished by their text.
- When selecting the smallest `doc_id`, nulls sort last.
- Other columns are never read implicitly, and filters pass them through unchanged.
- Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
