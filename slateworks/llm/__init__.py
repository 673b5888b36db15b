"""Preparation of text corpora for language-model training.

Each module holds one operator over DataFrames of documents, pages or vectors:
near-duplicate groups, personal data, token counts, toxicity, URL verdicts,
quality, nearest neighbours, benchmark contamination, language and source
mixing.  ``jobs`` applies each of them to the stored tables of a folder.

The per-text helpers run in the executors' Python workers.  This package's
code ships with the tasks, so executors need only PySpark and the numeric
libraries.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
