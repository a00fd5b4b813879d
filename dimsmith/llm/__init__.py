"""Operators that turn raw text, pages and conversations into training data."""

import sys

from pyspark import cloudpickle

# Functions that run in Python on executors travel with their job, so that
# executors need this package's requirements but not the package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
