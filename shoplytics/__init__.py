"""Clickstream and ad-click analytics on Spark DataFrames and Structured Streaming.

Batch jobs rank product categories and their most active sessions, measure page
to page conversion and the time spent on each page.  Stream jobs ban users who
click an ad too often, keep running click totals per day and place, rank the top
ads of each region and chart click trends over sliding windows.

Every job is a function from DataFrames to a DataFrame, so the same logic runs
on a static table, on a replayed topic and on a live stream.
"""

__version__ = "0.1.0"
