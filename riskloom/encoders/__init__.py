"""`pyspark.ml` stages that encode features numerically and can be persisted with a model."""
