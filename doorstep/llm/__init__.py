"""Operators that turn a raw text corpus into training data for language models.

Unlike the rest of the library, these run NumPy code inside tasks. That code is pickled by value
with the tasks, so the package still does not need to be installed on executors.
"""

from pyspark import cloudpickle

import doorstep

cloudpickle.register_pickle_by_value(doorstep)
