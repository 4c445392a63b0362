"""Operators that prepare text for training language models.

Each module holds one operator: it takes DataFrames, does its work as Spark jobs and
returns a DataFrame. ``queries`` applies the operators to a folder of tables.
"""

import sys

from pyspark import cloudpickle

# Functions that run in tasks travel with the job, so workers need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
