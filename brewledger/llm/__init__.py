"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a general interface; :mod:`.queries` applies them
to the tables of one folder with production parameters.
"""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the executors by value, so nothing has to be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
