"""Text preprocessing for language model training: extraction, filtering, deduplication and tokenization."""

from pyspark import cloudpickle

import quotemill

# Pickle functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(quotemill)
