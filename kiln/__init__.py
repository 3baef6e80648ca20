"""kiln: batch, warehouse, versioned-cell, document-search and streaming jobs as Spark DataFrame plans.

Every operator is a function from DataFrames (plus column names and parameters) to a DataFrame, so Catalyst
plans and optimizes the whole job.  Jobs that write output take the destination as an argument and return
what they wrote, read back.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# User functions defined in this package (aggregate steps, state folds, table functions) are shipped to the
# Python workers by value, so executors run them without having the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
