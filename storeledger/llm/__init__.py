"""Operations for preparing language-model training text, each a Spark job over a table.

Functions of this package that run inside tasks travel with them, so workers need the
third-party libraries but no copy of the package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
