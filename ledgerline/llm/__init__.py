"""Preparation of language-model training data on Spark.

Each module holds one operator on tables of documents, vectors or chat turns;
``jobs`` applies them to whole tables. Python code that runs inside tasks is
sent along with the tasks, so executors need no installed copy.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
