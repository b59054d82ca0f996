"""Prepare text corpora for language model training. Nothing else in nightrate depends on this package.

`main_text` and `url_filter` process web pages. `quality`, `licenses`, `decontamination`, `token_counts` and
`fingerprints` annotate individual documents. `near_duplicates`, `mixing` and `sharding` operate on the whole corpus.
`queries` applies each of them to a directory of tables.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need nightrate installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
