"""shelfrank: content-based book recommendation as Spark DataFrame jobs.

Catalogue rows become item vectors, cart and sales facts become weighted
user-book interactions, interactions average item vectors into user
profiles, and profiles are matched to books by cosine similarity, exactly
(blocked matrix products) or through a clustered vector index.  Sinks keep
versioned vector collections and export points in parallel batches.
"""

import sys

from pyspark import cloudpickle

# Functions of this package run inside Python tasks; ship them by value so
# executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = []
