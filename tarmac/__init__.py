"""Spark jobs for airline bookings, flights, seats and crews."""

import sys

from pyspark import cloudpickle

# Pickle the few Python helpers that run in tasks by value, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
