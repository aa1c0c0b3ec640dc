"""churnlens: activity-log analytics and churn prediction on Apache Spark.

The package turns a music service's raw activity log into a clean, typed
event table, profiles it, labels the users who cancelled, builds one
behavioural feature row per user, compares churn across user segments,
trains and evaluates MLlib classifiers, and scores and exports at-risk users.

Every operator is a function from DataFrame to DataFrame (or to a fitted
model), so the pieces compose with ``df.transform`` and leave physical
planning to Catalyst.

Layout:

* ``functions``  column expressions (time keys, text repair, location, agents)
* ``sources``    declared-schema readers, JSON-line parsing, sinks
* ``operators``  cleaning, enrichment, labels, features, profiling, segments,
                 evaluation, modeling and upserts
* ``streaming``  checkpointed Structured Streaming jobs over delivered lines
* ``plans``      end-to-end jobs that read a folder of tables and return a
                 DataFrame, one per named query
"""

__version__ = "0.1.0"
