"""Text corpus preprocessing for language-model training: filtering, deduplication, mixing and tokenization.

Every operator takes a DataFrame of documents with `doc_id` and `text` columns. Unless documented otherwise, it:

- processes full texts of any length and treats null text as empty;
- produces results per row, so duplicate rows give duplicate results and a null `doc_id` is passed through;
- ignores extra columns, regardless of their names;
- returns an empty result with the usual schema for empty input.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
