"""Text preprocessing for language-model training: cleaning, scoring, archiving and packing.

Nothing else in the library imports this package. Its operators take a DataFrame with an integer
``doc_id`` and a ``text`` column; other columns, regardless of name, are ignored or passed through.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
