"""Text preprocessing for LLM training: filtering, deduplication, decontamination and tokenization.

Operators take a DataFrame of documents with ``doc_id`` (bigint) and ``text`` columns, and ignore any others.
Those named ``drop_...`` return the retained rows with all input columns; the others define their own output schema.
Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle Python worker code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
