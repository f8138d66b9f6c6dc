"""Spark analytics for delimited roadside-stop exports.

Parse and validate raw export lines, encode dirty text fields into integer codes by fixed
rules, build frequency dictionaries and feature vectors, cluster stop rows with k-means and
train and score random-forest classifiers, all as DataFrame expressions and ``pyspark.ml``
stages that scale with the cluster.
"""

__version__ = "0.1.0"
