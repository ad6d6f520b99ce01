"""Preparing text corpora for language-model training: cleaning, de-duplication,
mixing, tokenising and scanning, as Spark jobs over document tables.

Functions of this package travel to the executors inside the jobs that use
them, so executors need the libraries that it imports but no copy of the package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
