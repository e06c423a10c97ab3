"""Operators for preparing language-model training data with Spark.

Each module holds one operator on DataFrames (the general interface) and the
job that runs it over the tables of a data folder. Nothing else in the
package imports this subpackage.
"""

import sys

from pyspark import cloudpickle

# Functions that run in Python workers are sent by value, so executors need no
# installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
