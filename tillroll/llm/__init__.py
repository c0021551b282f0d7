"""Corpus preparation for language-model training: filtering, deduplication, tokenization and batching.

Every operator takes DataFrames and the names of its input columns. Other columns pass through unchanged,
except that an output column overwrites an input column of the same name. Empty input produces empty
output, and duplicate rows are preserved unless the operator documents otherwise.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors need its dependencies installed, but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
