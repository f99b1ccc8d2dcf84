"""Operators that turn a text corpus into training data for language models.

Unless documented otherwise, each operator expects the columns ``doc_id`` and ``text``, and:

- returns every input row exactly once, with the operator's columns appended;
- overwrites an input column that has the same name as an added one, leaving the rest unchanged;
- treats null text as empty, and never truncates text;
- allows null or duplicate ids: every row is a document, and identical rows get identical results;
- returns an empty table with the same schema for empty input.
"""

import sys

from pyspark import cloudpickle

# Pickle functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
