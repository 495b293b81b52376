"""Flight-operations analytics on Apache Spark.

Builds a feature table from flight, booking, bag and airport extracts, scores each flight's operational
difficulty, ranks flights by day, and reports the most difficult destinations and their drivers.
"""

import sys

from pyspark import cloudpickle

# Pickle by value so the few functions that run in Python workers are serialized with their tasks
# and executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
