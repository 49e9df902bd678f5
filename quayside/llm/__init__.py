"""Operators that turn a raw corpus into training data for language models.

This subpackage is optional: it uses the shared helpers, but the core library never imports it.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
