"""Operators that turn crawled text into training data: archives, extraction,
deduplication, classification, scoring, decontamination and mixing.

Functions of this package travel to the executors with the job, so the package needs to be
installed on the Spark driver only; the executors need numpy and pyarrow.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
