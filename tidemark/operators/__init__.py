"""DataFrame -> DataFrame operators, grouped by domain.

Operators never read the clock (the run time is an argument), never loop over
symbols on the driver and never collect table-sized data.
"""
