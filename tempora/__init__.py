"""tempora: keyed time-series analysis and forecasting on Spark DataFrames.

Every operator takes long DataFrames of many keyed series at once
(``keys..., ts, value``) and returns a lazy DataFrame.  Calendar wrangling,
windows and profiles run as native Spark expressions; per-series numerics
(smoothing, HP filter, unit-root tests, ARIMA) run as NumPy kernels inside
``applyInPandas`` after Spark has reduced each series to its bounded
calendar grid.
"""

__version__ = "0.1.0"

# Ship the package's functions to Python workers by value, so executors do
# not need it installed (UDFs and kernels reference library helpers).
from pyspark import cloudpickle as _cloudpickle
import sys as _sys

_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
