"""L-BFGS optimizer for the classifier, with one Spark pass per objective evaluation.

MLlib's estimator has the same design but always optimizes over standardized features. On TF-IDF
that inflates rare terms, and on millions of requests the loss is still several percent above the
minimum after hundreds of passes. Preconditioning with the loss curvature needs well under a hundred.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
