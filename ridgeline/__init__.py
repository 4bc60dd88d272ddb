"""ridgeline: predictive analytics on tables, built on Spark SQL and pyspark.ml.

Two model recipes and the operators they are made of:

* an hourly rental-demand forecast per bike-share station (calendar parts, calendar
  corrections, rule-based flags, learned season totals, forest and boosted regressors on
  log counts, blended into one integer forecast), and
* a passenger survival classifier (mean and model-based imputation, rule-based
  passenger features, frequency-ranked one-hot encoding, cross-validated tree and
  perceptron classifiers).

Packages:

* ``sources``   declared table schemas, table readers and CSV sources and sinks
* ``functions`` column expressions (calendar, weather flags, passenger rules, log scale)
* ``operators`` DataFrame operators (dedup, group statistics, imputation, encoding,
  evaluation, tuning)
* ``plans``     the queries and the two recipes, each a function of ``(spark, tables_dir)``
* ``streaming`` the demand forecast applied to a streaming feed
"""

__version__ = "0.1.0"
