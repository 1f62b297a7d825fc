"""cinefold: collaborative filtering on explicit movie ratings, built on Spark.

The package loads and profiles rating, catalogue and user tables, types and
quarantines a text feed of new ratings, trains non-negative matrix
factorisation models with reproducible splits and cross-validated tuning,
scores and ranks movies for any set of users in one distributed job, and runs
the feed and the request table as Structured Streaming queries.

Layout:

* ``functions``  column expressions (validity rules, text parsing, hashing,
  dot products) shared by every job;
* ``sources``    table readers, the text-feed parser and the model folder;
* ``operators``  DataFrame-to-DataFrame building blocks;
* ``plans``      whole jobs that read a folder of tables and return a result;
* ``streaming``  the streaming forms of the feed and request jobs.
"""

__version__ = "0.1.0"
