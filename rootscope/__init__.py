"""rootscope: anomaly detection and root-cause reports for operational metrics on Spark.

Raw tagged points are normalized into series, turned into lagged window features,
scored by one regression model per metric, checked against alert thresholds, and
summarised in reports that rank the most anomalous metrics around each incident.
Every step is a DataFrame transformation, so Catalyst plans and Spark distributes it.
"""

__version__ = "0.1.0"
