"""fleetstock: device ordering and managed-inventory analytics on Spark.

Every operator is a pure function from DataFrames to a DataFrame; jobs in
``fleetstock.plans`` and ``fleetstock.streaming`` compose them and publish the
next state of the tables they change.
"""

__version__ = "0.1.0"
