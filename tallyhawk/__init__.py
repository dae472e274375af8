"""tallyhawk: sales analytics and anomaly detection as Spark DataFrame jobs.

The library turns raw order-line exports into a clean sales snapshot, computes
KPIs and time-series features, flags unusual days with rolling z-score, Tukey
fence (IQR) and percentage-change detectors, scores those detectors against
injected labels, keeps an incident memory with similarity search, prepares and
checks batch explanations from a model callable, routes findings into a
de-duplicated action outbox, and analyses the logs of its own runs.

Every operator is a plain function from DataFrame(s) to a DataFrame, so it
composes with ``DataFrame.transform`` and lets Catalyst plan the work.
"""

__version__ = "0.1.0"
