"""Prepare text corpora for language-model training.

Each operator is a module of DataFrame transformations; ``queries`` applies them to a data
directory. Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors need only its third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
