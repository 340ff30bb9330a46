"""DataFrame transformations. Each takes a DataFrame first, so it chains with ``df.transform``.

DataFrames have no implicit row order: order-dependent operators take ``order_by``, whose columns
should uniquely identify a row. Column names starting with an underscore are reserved for
intermediate values.
"""
