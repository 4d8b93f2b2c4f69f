"""Immunization-financing indicators on Spark: from raw pages and exports to published reports."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle task functions by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
