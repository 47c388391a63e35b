"""tessera: analytics over tables and streams, written as Spark DataFrame jobs.

Sub-packages:

* ``tessera.functions``  -- column expressions (cell ids, tokens, hashes, distances).
* ``tessera.sources``    -- readers and writers: raw record lines, logs, dumps, text,
  key/value and columnar files.
* ``tessera.operators``  -- reusable table operators: null-safe joins and cogroups,
  sampling, bounded estimates, quantiles, global positions, iteration helpers.
* ``tessera.plans``      -- the jobs: cellular analytics, text, logs, graphs,
  machine learning, ratings and relational reports.
* ``tessera.streaming``  -- tick-based stream operators: tick assignment, sliding
  windows, per-key state, file sinks and restartable ingestion.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Python functions that run on executors (pandas UDFs, mapInPandas, applyInPandas)
# are shipped by value, so executors do not need this package installed.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
