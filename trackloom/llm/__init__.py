"""Operators that turn a corpus of documents into training data for language models."""

import sys

from pyspark import cloudpickle

# Pickle this subpackage by value so its code is serialized with the tasks and executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
