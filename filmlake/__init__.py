"""Spark jobs that merge film catalogue and rating site data into a validated data model and analyse it."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the functions that run in Python workers by value, so the package need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
