"""orderlens: cleaning and analysis of online-shop order data on Apache Spark.

Raw products, customers, orders and order lines are cleaned, checked and
loaded, then queried for revenue, returns, rankings, customer value, churn
risk, cohort retention, products bought together and period reports. Every
operator is a function from DataFrames to DataFrames built on Spark's own
DataFrame functions.
"""

__version__ = "0.1.0"
