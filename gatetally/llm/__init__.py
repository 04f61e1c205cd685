"""Text corpus preprocessing for language model training.

Operators take a DataFrame with an integer ``doc_id`` and a ``text`` column. Unless noted otherwise:

* Operators return the input rows and columns with their output columns added. An input column with
  the same name as an output column is replaced; all others pass through, regardless of name.
* Null text is treated as empty, and text is never truncated.
* Each row is a separate document, even if its id is null or the row is an exact duplicate.
* Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
