"""Operators for preparing large text corpora: filtering, deduplication, search, scoring, tokens.

Each module holds one operator over DataFrames; `queries` applies them to the tables of a data
folder. Nothing else in the library imports this subpackage.
"""

import sys

from pyspark import cloudpickle

# Functions that run on executors travel with the job, so the package need not be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
