"""Jobs that prepare a text corpus for training a language model.

Operators take a DataFrame of documents with an integer `doc_id` and a `text`. Null text is treated
as empty. Other columns are ignored or passed through, regardless of name. A column added by an
operator overwrites any existing column with the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
