"""Operators for preparing language-model training data from large text tables.

Each module holds one operator with its own general interface; ``queries``
applies them to the ``documents``, ``pages``, ``embeddings`` and ``labels``
tables of a data folder.  Functions that run inside Python workers are shipped
by value, so executors need the third-party libraries but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
