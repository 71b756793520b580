"""armlog: analysis tables from the event logs of adaptive experiments, on Spark.

From a log of arm assignments, rewards and context values, armlog infers each
experiment's reward variable, matches every assignment to the first reward
that followed it, credits each reward once, attaches point-in-time context
values, exports per-experiment datasets and the context history, and reports
reward latency, data quality and arm statistics.  Every job is a plan of
DataFrame operations over all experiments at once.
"""

import sys

from pyspark import cloudpickle

from armlog.model import Conventions, ExperimentLog

# The few pandas UDFs of the library are shipped to Python workers by value,
# so executors need numpy and pandas but not this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["Conventions", "ExperimentLog"]
