"""Corpus preparation for language-model training.

Sharding, exact and near deduplication, language identification, chat
formatting, personal-data detection, benchmark decontamination and sequence
packing, each as a Spark job over a ``documents`` or ``conversations`` table.

Functions that run in Python workers are shipped with the job, so executors
need numpy and pyarrow but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
