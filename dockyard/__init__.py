"""dockyard: shipment data-quality and delivery analytics on Apache Spark.

Raw landed CSV lines become typed bronze records; cleansing splits them into a
trusted silver table and a quarantine set; a star schema (five dimensions and a
fact) is built from the trusted table, checked against declared quality rules,
and summarised into delivery and failure marts. Every step is a DataFrame
transformation made of Spark built-ins, so the same code runs on a laptop or a
cluster.
"""

__version__ = "0.1.0"
