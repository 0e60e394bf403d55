"""A PySpark medallion data lake (bronze, silver, gold) for monthly export declarations."""

import sys

from pyspark import cloudpickle

from tradelake.lake import Lake
from tradelake.session import build_session

__all__ = ["Lake", "build_session"]

# Pickle the few executor-side helpers by value so the package need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
