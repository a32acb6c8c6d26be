"""Preparing text corpora for language-model training.

Every operator takes ordinary DataFrames (`documents` with ``doc_id`` and
``text``, `embeddings` with ``vec_id`` and ``embedding``) and reads only the
columns it names, so further columns never matter. Functions that run inside
tasks travel with them, so executors need numpy, pandas, pyarrow and xxhash,
but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
