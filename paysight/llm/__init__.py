"""Preparation of text for language-model training: language, duplicates,
benchmark leaks, personal data, licences, quality, toxicity, archives and
source mixing. Each module holds one operator and the job that applies it to
a folder of tables.
"""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the executors inside the jobs that use
# them, so it doesn't have to be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
