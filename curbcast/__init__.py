"""Demand forecasting and price-impact analysis for trip data on Apache Spark."""

import sys

from pyspark import cloudpickle

from curbcast.period import Period
from curbcast.study import Intervention, Study, TripFile

__all__ = ["Intervention", "Period", "Study", "TripFile"]

# A few NumPy helpers run inside Python workers. Pickle them by value so that this library does
# not need to be installed on every executor.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
