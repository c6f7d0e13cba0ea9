"""Training-data preparation: cleaning, deduplicating, mixing, sharding and formatting text."""

from pyspark import cloudpickle

# Functions that run on executors are sent whole, so executors need not have this package installed.
cloudpickle.register_pickle_by_value(__import__(__name__, fromlist=["*"]))
