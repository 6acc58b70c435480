"""Transformations from DataFrames to DataFrames.

Price data comes in four layouts, and parameters are named after them:

``prices``
    Rows of ``date``, ``ticker``, ``close`` and so on, which may contain duplicate bars.
``histories``
    One row per ticker, with its deduplicated ``bars`` as an array in date order.
``bars``
    One row per ticker and date.
``series``
    One row per ticker with plain arrays of ``dates`` and ``values``, the cheapest form to copy.

``panel.to_histories`` builds histories, which ``panel.to_bars`` and ``panel.to_series`` convert.
"""
