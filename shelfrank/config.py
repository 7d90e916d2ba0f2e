"""Defaults shared by every job.

All of them can be overridden by keyword arguments where they are used.
"""

# Length of every item and user vector, and the metric of both collections.
VECTOR_DIM = 384
METRIC = "cosine"

# Unit weight of each behaviour action; an action not listed here weighs nothing.
ACTION_WEIGHTS = {
    "view": 1,
    "click": 2,
    "wishlist": 3,
    "cart": 5,
    "purchase": 10,
}

# Star ratings: the scale, the rating that says nothing either way, and the weight of each star above it.
MIN_STARS, MAX_STARS = 1, 5
NEUTRAL_STARS = 3
RATING_WEIGHT = 5

# Payment statuses that make a sales line count as a purchase (compared lower-cased).
ALLOWED_PAYMENT_STATUSES = ("paid", "completed", "success")

# An epoch above this value is read as milliseconds, otherwise as seconds.
EPOCH_MILLIS_THRESHOLD = 1_000_000_000_000

# Results per user: default, and the bounds a request may ask for.
DEFAULT_TOP_K = 20
MIN_TOP_K = 1
MAX_TOP_K = 100

# Points per call when publishing to an external store.
DEFAULT_BATCH_SIZE = 1000

# The six source tables of the warehouse.
SOURCE_TABLES = ("dim_books", "dim_users", "dim_date", "fact_cart", "fact_reviews", "fact_sales")
