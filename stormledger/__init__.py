"""Climate, economic and disaster risk analytics on Apache Spark.

Daily weather readings, yearly country indicators and disaster records are
landed, cleaned and joined into a city-year feature table; from it the
library derives rankings, risk quadrants, distributions, correlations,
leave-one-out heat baselines, Holt-Winters forecasts and boosted-tree risk
models.  Every operator is a DataFrame-to-DataFrame function that holds for
any number of cities and years.
"""

import sys

from pyspark import cloudpickle

# Functions that run inside Python workers (per-group kernels of
# applyInPandas and applyInPandasWithState) travel to executors by value
# with each task, so executors need NumPy and pandas but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["session", "schemas"]
