"""Preparing text, chat and vector tables for language-model training.

Nothing else in the package imports this folder. Functions that run in Python
workers are shipped with their tasks, so executors need no copy of the package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
