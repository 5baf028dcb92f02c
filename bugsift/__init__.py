"""bugsift: classify issue reports as bugs or not, at scale, on Spark.

The package assembles a labelled corpus from hand-labelled issue keys, harvested
one-line summaries and newly labelled reports; cleans, tokenises and stems the
text; builds term-count features; and trains, tunes and compares Naive Bayes,
random forest and linear SVM classifiers. Every step is a Spark DataFrame job.

Layout:

* ``sources``   -- table readers with declared schemas, CSV import and export.
* ``functions`` -- Column expressions: text cleaning, tokens, Porter stemming,
  HTML titles, seeded hashing, metric ratios.
* ``operators`` -- DataFrame -> DataFrame building blocks: corpus, features,
  Naive Bayes, ROC area, harvest, profiling, ingestion, MLlib models.
* ``plans``     -- end-to-end jobs over a folder of input tables; each takes
  ``(spark, tables_dir)`` and returns a DataFrame.
* ``streaming`` -- Structured Streaming jobs over stored pages and reports.
"""

__version__ = "0.1.0"
