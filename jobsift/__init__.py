"""jobsift: telling genuine job postings from fake ones with Spark.

The package loads raw postings, cleans and profiles them, builds a fixed
122-column feature table, cross-validates a boosted-tree classifier, scores
new postings and arriving feed messages, and reports verdicts and feature
importance. Every step is a DataFrame transformation, so the same code runs
on a laptop and on a cluster.
"""

__version__ = "0.1.0"
