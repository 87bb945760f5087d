"""marquee: film-credit analytics and rating prediction on Apache Spark.

The library curates raw film-database dumps, aggregates credits into a wide
per-person feature table, tunes and trains boosted-tree regressors, and scores
framed binary feature messages in batch or as a stream.  Every step is a Spark
job built from DataFrame operators that take column names as arguments; the
film-specific names live in :mod:`marquee.film`.
"""

__version__ = "0.1.1"
