"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its own general interface; ``queries`` applies them to the
``documents``, ``pages``, ``labels`` and ``benchmark`` tables of a folder.
"""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the executors as code, so that those need numpy, pyarrow and
# xxhash installed but not this library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
