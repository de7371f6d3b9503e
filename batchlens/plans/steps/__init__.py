"""Queries that expose the intermediate output of each pipeline stage.

Use them to debug an unexpected value in a report. They show the input data, failed validation
rules, selected rows and join results.
"""
