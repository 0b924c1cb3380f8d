"""DataFrame operators for any number of keyed time series.

``keys`` lists the columns that identify a series. They must be non-null, and an empty list means a
single series. The time column is ``ts``, or ``origin`` when rows represent forecast origins.
"""
