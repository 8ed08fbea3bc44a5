"""Preparing training text for language models: filtering, deduplication, mixing, packing and chat formatting."""

import sys

from pyspark import cloudpickle

# Functions that run on executors are shipped with the job, so executors need not install the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
