"""DataFrame-to-DataFrame operators of the customer tables.

Operators never create or stop a session, print, or bring table data to
the driver; clocks are parameters.
"""
