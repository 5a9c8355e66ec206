"""County storm-risk analytics on Spark.

The package turns landed storm-event records, census vulnerability estimates and
census-tract shapes into county risk tables: a gap-free county-by-year panel of
severe storm episodes, Poisson frequencies, a Weibull severity fit, simulated
annual losses, map layers, k-means service areas with depots, and measures of how
even those areas are.

Layout:

* ``sources``    -- reading the landed tables and storing results.
* ``functions``  -- ``Column`` expressions (codes, dates, geometry math).
* ``operators``  -- ``DataFrame -> DataFrame`` building blocks.
* ``streaming``  -- Structured Streaming versions of the ingest steps.
* ``plans``      -- jobs that compose operators over a folder of input tables.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Ship this package's code with pandas UDFs by value, so Python workers need not
# find the package on their own path.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
