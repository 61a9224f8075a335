"""Prepare text for language model training: extraction, cleaning, deduplication and packing.

Operators take and return DataFrames. Document operators expect an integer ``doc_id`` column and a
``text`` column. Unless documented otherwise, they follow these conventions:

- Other columns pass through regardless of name. An output column replaces one of the same name.
- Null text is treated as an empty string.
- Where document order matters, a null ``doc_id`` sorts last.
- Rows with the same ``doc_id`` and ``text`` count as one document, and each gets the same result.
- Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
