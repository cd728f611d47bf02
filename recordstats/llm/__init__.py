"""Operators that turn raw documents, pages and conversations into training data.

Functions of this package travel to the executors with the job, so it need not be installed there.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
