"""Named queries and jobs.

Each function takes a session and the folder holding the input tables and
returns a DataFrame.  Jobs that store output write it under the session's
checkpoint folder first and return what reading the store back gives.
"""
