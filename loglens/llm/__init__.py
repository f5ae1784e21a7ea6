"""Operators that turn a web crawl into training data for language models.

Spark partitions, groups and joins the corpus, and NumPy processes blocks of text within each task.
The task code is pickled by value with each job, so executors do not need this package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
