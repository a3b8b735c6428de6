"""featureforge: feature engineering, model ensembling and evaluation on Spark DataFrames.

The package turns raw tables into features, folds, fitted models, blended predictions and
evaluation reports. Operators are DataFrame-to-DataFrame functions (``operators``), column
expressions live in ``functions``, readers and writers in ``sources``, stream ingestion in
``streaming`` and the end-to-end jobs over concrete tables in ``plans``.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Python-side steps (pandas UDFs, applyInPandas kernels) call helpers of this package. Pickling
# the package's functions by value ships them with each task, so executors run them without
# having the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
