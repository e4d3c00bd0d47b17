"""Operators that turn raw text into training data for language models.

Unless documented otherwise, every operator takes documents with an integer ``doc_id`` and a
``text`` column, and handles edge cases as follows:

- Null text is treated as an empty string. Text is never truncated.
- A null ``doc_id``, language or source is treated as a regular value.
- IDs need not be unique. Reports have one row per input row, and equal rows get equal results.
- Empty input produces an empty result with the usual schema.
- Extra columns are never read, regardless of name. Filters pass them through unchanged.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
