"""Training-data operators over large text corpora: duplicates, quality, licences, packing and token files.

Functions of this package that run inside Spark tasks travel with the job, so
executors need only PySpark, pyarrow and numpy installed, not this library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
