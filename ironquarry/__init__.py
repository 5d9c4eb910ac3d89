"""Build, publish and audit a corpus of mainframe source code with Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the helpers that run in Python workers by value, so executors need the package's
# dependencies installed but not the package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
