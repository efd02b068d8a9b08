"""Operators that turn a raw text corpus into training data for language models.

The rest of the library doesn't depend on this package. Its task functions are pickled by value, so executors
need numpy, pyarrow, xxhash, zstandard and tokenizers installed, but not this library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
