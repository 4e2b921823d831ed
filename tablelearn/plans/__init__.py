"""End-to-end jobs.  Each public job takes ``(spark, base)``, where ``base`` is
the folder holding the input tables, and returns its result as a DataFrame.
Jobs that save models or tables write them under a fresh folder inside the
cluster's shared checkpoint folder (see ``tablelearn.session``)."""
