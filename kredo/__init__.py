"""kredo: customer risk features from mobile-money payments, built on Spark.

The package turns raw payment rows into per-customer features, profiles the
payment table, encodes features (imputation, scaling, one-hot, Weight of
Evidence), derives a proxy high-risk label by clustering, and trains,
evaluates and applies classifiers. Every job is a Spark DataFrame plan; the
driver only ever holds fitted statistics of bounded size.
"""

__version__ = "0.1.0"
