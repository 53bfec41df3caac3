"""Prepare text, chats and embeddings as LLM training data. See README.md in this package."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its code ships with each task and executors need only third-party dependencies.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
