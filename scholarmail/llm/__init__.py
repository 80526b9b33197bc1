"""Operators that prepare text corpora for language-model training.

Each module holds one operator over a documents (or embeddings) DataFrame; ``queries`` applies them to the tables of
a folder. Functions that run inside tasks travel with the job, so executors need no installed copy of the package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
