"""Jobs over a collection folder: each reads the tables it needs and composes operators.

Every job takes ``(spark, folder)`` plus keyword settings and returns a
DataFrame. Jobs that change state write complete new tables into a fresh
folder under the shared work root and return what they wrote.
"""
