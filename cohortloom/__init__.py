"""Severe-illness cohorts, genotype quality control and association scans on Apache Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Serialise task code by value so the package does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
