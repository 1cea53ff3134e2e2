"""kestrel: predictive analytics on Spark DataFrames.

Profiling, cleaning and encoding, repeatable splits and rebalancing, distributed model fitting,
cross-validation, customer segmentation, and batch and streaming analysis of decision logs.
"""

__version__ = "0.1.0"
