"""A layered PySpark warehouse that loads nightly files into RAW, CORE, a star-schema mart and a dashboard."""

import sys

from pyspark import cloudpickle

from nightmart.plans.dashboard import read_dashboard
from nightmart.plans.nightly import run_night
from nightmart.session import build_session
from nightmart.warehouse import Warehouse

__all__ = ["Warehouse", "build_session", "read_dashboard", "run_night"]

# Pickle task code by value, so executors need NumPy and Arrow installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
