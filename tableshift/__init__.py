"""Expand/contract migrations of large tables on Spark, with validation checks.

``functions``, ``operators`` and ``sources`` are table-agnostic. ``plans`` and ``streaming``
compose them into the jobs that migrate a database of clinical records.
"""

import sys

from pyspark import cloudpickle

# Serialize task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
