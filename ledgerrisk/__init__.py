"""ledgerrisk: behavioural credit-risk analytics on Spark.

Transaction messages become bronze, silver and gold layers, then account
features, labels, a logistic probability-of-default model and its
evaluation, with data-quality gates between the stages.  Every stage is a
``DataFrame -> DataFrame`` function, so the stages chain with
``DataFrame.transform`` and Catalyst plans each job as a whole.
"""

__version__ = "0.1.0"
