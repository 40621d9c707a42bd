"""Text corpus preparation for language model training: filtering, deduplication, mixing, encoding.

Nothing else in tickertide imports this package. Its code is pickled by value and shipped with each
task, so executors need NumPy, pandas, PyArrow and xxhash, but do not need tickertide installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
