"""Text preparation for language-model training: extraction, filtering, deduplication and packing.

Operators take DataFrames of documents (``doc_id``, ``text``), pages (``page_id``, ``url``,
``html``), chat turns (``conv_id``, ``turn``, ``role``, ``text``) or vectors (``vec_id``,
``embedding``). ``queries`` applies them to a data directory.
"""

import sys

from pyspark import cloudpickle

# Pickle this subpackage by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
