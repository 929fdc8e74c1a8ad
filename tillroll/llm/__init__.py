"""Text preprocessing for LLM training: filtering, deduplication, mixing and tokenization.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column; some also
need ``lang`` or ``source``. Nothing else in the library depends on this package; see its README.
"""

import sys

from pyspark import cloudpickle

# Serialize task code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
