"""Text preprocessing for language model training: cleaning, deduplication, mixing and sharding.

Operators take a DataFrame with ``doc_id`` and ``text`` (``url`` and ``html`` for pages). The following
rules apply to all operators; see each operator's docstring for additional behaviour:

- Null text is treated as empty. Texts are always read in full, so each must fit in a task's memory.
- Ids may be null or duplicated. This never causes rows to be dropped or duplicated.
- Extra columns may have any name. An output column replaces an input column with the same name.
- Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
