"""Jobs composed from the operators: reports, loads, marts and multi-month runs.

Every job function takes the session and the folder holding the input
tables, plus keyword parameters with defaults, and returns a DataFrame.
"""
