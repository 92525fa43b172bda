"""syncweave: multi-tenant CRM and ad-platform ingestion on Spark.

The library turns landed API pages into typed staging rows, works out what
each account still has to load, reduces append-only change logs to current
state, refreshes daily ad history and builds an ad star schema. Every
operator is a function from DataFrames to DataFrames, so one Spark job
processes all tenants and accounts at once.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Functions that run in Python workers (grouped pandas steps, the paged scan)
# travel by value, so executors need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
