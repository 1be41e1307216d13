"""Preparation of text corpora for training language models: sharding,
toxicity, near-duplicates, URL rules, source mixing, quality, personal data,
benchmark decontamination, licences and repeated passages."""

import sys

from pyspark import cloudpickle

# Python tasks carry this package's code with them, so executors need not have it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
