"""loupe: predictive analytics on Spark DataFrames.

Profiling, reproducible splits, feature preparation, regression, nearest
neighbours, linear classifiers, small neural networks, tuning and evaluation,
each written as Spark jobs that take and return DataFrames.
"""

__version__ = "0.1.0"
