"""Text preprocessing for language-model training: filtering, deduplication, tokenisation, chat formatting and packing.

Nothing else in the library depends on this package. Code that runs inside tasks is pickled by value, so executors
need the package's dependencies but not the package itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
