"""Text preprocessing for LLM training: filtering, deduplication, redaction, scoring, tokenisation and sharding.

Nothing else in the library depends on this package. Its operators follow three conventions:

- Null texts are treated as empty strings, and invalid UTF-8 bytes as U+FFFD. Input texts are never truncated.
- Operators that add columns preserve all rows, including duplicates, and overwrite input columns with the same
  name. All other operators read only the columns they specify.
- Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
