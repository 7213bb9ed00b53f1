"""Operators that prepare text for training language models.

They read fixed column names, such as ``doc_id`` and ``text``, and ignore all other columns. Report
functions return only their own columns, and ``drop_*`` functions preserve the input schema, so
column names cannot collide. Empty input produces an empty result.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
