"""Literature reviews on Spark: search, enrich, rank, download and extract text at corpus scale."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so the few Python helpers that run on executors are serialized with their tasks
# and the package does not have to be installed on the workers.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
