"""Model training, evaluation, explanation and storage on ``pyspark.ml``."""
