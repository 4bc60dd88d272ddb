"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its general interface and the query that applies it to
the input tables. All of them are Spark jobs: rows are pre-aggregated before they are
shuffled, hot keys are split, and only bounded summaries reach the driver.
"""
