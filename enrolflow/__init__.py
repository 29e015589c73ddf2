"""enrolflow: course-recommendation data work as Spark jobs.

The package turns raw course-catalog, learner and enrolment tables into keyed
tables, profiles and cleans them, builds and prunes a course knowledge graph,
assigns dense ids, derives ordered sequences and train/validation/test splits,
samples training examples, scores and trains factorization and sequence
models, evaluates them with ranking metrics and keeps each learner's top
recommendations current from a page-view stream.

Layout:

* ``sources``   - explicit schemas, table readers, keyed (idempotent) loads,
                  delimited and split-file writers, message records.
* ``functions`` - column expressions shared by the operators (JSON lists,
                  normalisation, seeded hash draws, padded windows).
* ``operators`` - DataFrame -> DataFrame building blocks.
* ``plans``     - end-to-end jobs over a folder of tables, one function per
                  job taking ``(spark, data_dir)``.
* ``streaming`` - the Structured Streaming side: stream parsing, per-learner
                  state and live recommendations.
"""

__version__ = "0.1.0"
