"""Operators that turn a text corpus into training data for language models.

A *corpus* is a DataFrame with the columns ``doc_id`` and ``text``. Unless an operator documents otherwise:

* null text is treated as an empty string, and null in any other column is treated as a distinct value;
* a *word* is a sequence of characters delimited by ASCII whitespace;
* an operator that returns the corpus preserves its other columns, overwriting any that share an output column's name;
* an empty corpus produces an empty result.
"""

import sys

from pyspark import cloudpickle

# Pickle by value so the code ships with each task and executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
