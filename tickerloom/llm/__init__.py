"""Text preprocessing for language-model training: filtering, deduplication, scoring, tokenisation and archiving.

The operators take documents with the columns `doc_id` and `text`, or pages with `page_id`, `url`
and `html`. Unless documented otherwise, null text is treated as empty, null ids are preserved,
every input row produces one output row (including duplicates), extra columns are ignored
regardless of their names, and empty input produces an empty result.
"""

from pyspark import cloudpickle

import tickerloom

# Pickle task functions by value, so executors need the third-party dependencies but not this package.
cloudpickle.register_pickle_by_value(tickerloom)
