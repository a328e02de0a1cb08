"""Text corpus preparation for language model training.

Unless documented otherwise, operators take a DataFrame with an integer ``doc_id`` and a ``text``.
"""

import sys

from pyspark import cloudpickle

# Pickle the NumPy kernels by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
