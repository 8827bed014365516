"""``pyspark.ml`` wrappers for the operators, supporting pipelines, tuning and ML persistence.

Stages take keyword parameters and operate on named columns rather than assembled vectors.
"""
