"""Offline Spark jobs for a news and video recommender.

``functions``  column expressions for text, URLs, timestamps, arrays and classifier predictions
``sources``    schema definitions, readers, and outputs that are replaced only once fully written
``operators``  DataFrame transformations
``models``     text classifiers, topic models, embeddings and the click model
``plans``      end-to-end batch jobs, from input paths to published outputs
``streaming``  streaming jobs that process files as they arrive
``queries``    every job and transformation, ready to run on a directory of Parquet tables
``llm``        optional transformations that turn a corpus into language model training data
"""

import sys

from pyspark import cloudpickle

# Pickle the few NumPy routines by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
