"""tillpoint: a Spark-native retail invoice warehouse and analytics library.

Raw invoice lines are cleaned, modelled as a star schema (one fact table and
three dimensions) stored as Parquet, and analysed with DataFrame functions:
revenue KPIs and trends, product and market rankings, return rates, customer
value, purchase rhythm, cohort retention and RFM segmentation.
"""

__version__ = "0.1.0"
