"""Spark jobs that load market data and screen it for profitable, oversold stocks."""

import sys

from pyspark import cloudpickle

from lowtide.settings import Settings

__all__ = ["Settings"]

# Pickle the helpers that run inside tasks by value, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
