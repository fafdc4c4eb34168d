"""marketframe: market-data jobs on Spark DataFrames.

Price panels, zero-rate curves, factor files and reference lists, loaded from
CSV, Parquet or Feather and processed as lazy DataFrame plans that Spark
optimises and distributes.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Python code that runs in tasks (pandas functions, the Feather source) is
# shipped by value, so executors need pyspark and pyarrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
