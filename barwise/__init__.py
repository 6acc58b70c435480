"""Equity price analytics on Apache Spark: ingestion, indicators, risk, reports and streaming."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Serialise task code by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
