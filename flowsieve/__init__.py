"""Network flow analytics on PySpark: validation, traffic features and anomaly detection."""

import sys

from pyspark import cloudpickle

# Pickle the few NumPy and Arrow helpers by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
