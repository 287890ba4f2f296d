"""Batch sales analytics on Spark: typing, publishing and reporting of sales files."""
