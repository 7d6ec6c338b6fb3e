"""riskframe: transaction risk scoring on Spark.

Profiles transaction feeds, builds customer features, derives a proxy risk
label from recency / frequency / monetary clusters, trains and evaluates
classifiers, and scores tables and streams. Every step is a Spark job over
DataFrames; only fitted statistics (centres, medians, vocabularies, model
coefficients) ever reach the driver.
"""

__version__ = "0.1.0"
