"""Text corpus preparation for language model training: deduplication, scoring, filtering, mixing and sharding.

Every operator takes a DataFrame with a ``doc_id`` and a ``text`` column. Unless its docstring says otherwise:

- it returns one row per input row, including duplicates, and no rows for an empty table;
- null text is treated as empty, and texts are never truncated;
- ``doc_id`` may be null or non-unique: rows are identified by id and text together;
- other columns pass through unchanged, except that a result column overwrites one of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
