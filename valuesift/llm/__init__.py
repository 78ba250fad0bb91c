"""Prepare a text corpus for training language models. See ``README.md`` in this folder."""

from pyspark import cloudpickle

import valuesift

# Pickle this package by value so its code ships with each task. Executors need numpy, pyarrow and
# xxhash installed, but not valuesift.
cloudpickle.register_pickle_by_value(valuesift)
