"""roadfeed: road-incident and weather feeds as Spark DataFrame jobs.

Landed API responses (one row per response, the "envelope") are validated,
deduplicated, decoded and projected with native Spark expressions, then
written as minute-keyed snapshot objects or analysed in place.  Every
transform takes and returns a DataFrame so the same code serves batch jobs
and Structured Streaming micro-batches.

Layout:
    functions/  column expressions (JSON access, codes, time, geometry, text)
    sources/    readers with declared schemas, request builders, fetch jobs
    operators/  DataFrame -> DataFrame transforms (validation, flattening,
                projection, analytics)
    sinks/      object exports, warehouse load, table merges
    plans/      end-to-end jobs that read a folder of tables
    streaming/  Structured Streaming forms of the jobs
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Python functions of this package that run in tasks (vectorised UDFs,
# mapInPandas writers) are shipped by value, so executors need not have the
# package installed.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
