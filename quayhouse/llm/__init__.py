"""Operators that prepare text corpora and embeddings for training language models.

Nothing else in the library imports this package. Its executor-side code is pickled by value and
shipped with each job, so executors need only numpy, pandas, pyarrow, regex and zstandard.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
