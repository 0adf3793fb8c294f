"""telemark: classification of bank telemarketing calls on Apache Spark.

The library reads landed call exports, cleans and labels rows, encodes
categorical and numeric predictors into feature vectors, splits rows
repeatably, fits and applies logistic regression, linear SVM, decision tree
and multilayer perceptron models, and reports confusion matrices, accuracy
and tree rules as DataFrames.  Everything runs as DataFrame / ``pyspark.ml``
work on the cluster; only small model parameters and per-column sizes ever
reach the driver.

Sub-packages:

* ``functions`` -- Column-level building blocks (labels, hash split, dates).
* ``operators`` -- DataFrame operators (dictionaries, encoders, metrics,
  profiles, scorers for given models, MLlib fit wrappers).
* ``sources``   -- table loading and parsing of semicolon export lines.
* ``plans``     -- end-to-end jobs and reports over the call tables.
* ``streaming`` -- Structured Streaming versions of ingest, scoring and
  running counts.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
