"""textmill: Spark-native text mining for job-advertisement corpora.

The library cleans raw ad sections, separates languages with character n-gram
profiles, builds n-gram vocabularies and document-term matrices, factorises
them with alternating least squares, and trains, applies and evaluates LDA
topic models by collapsed Gibbs sampling. Every step is a DataFrame to
DataFrame function; the ``plans`` package wires them into jobs.
"""

__version__ = "0.1.0"
