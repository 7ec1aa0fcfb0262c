"""Operators that prepare text and vectors for training language models."""

import sys

from pyspark import cloudpickle

# Python workers get these functions with their code, so they need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
