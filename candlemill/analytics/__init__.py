"""Charts, signals, risk measures and comparisons.

Unless noted otherwise, these functions take *bars* as returned by `daily_bars`: one row per
ticker and date. Rows per ticker are therefore bounded by the number of dates and fit in one task.
Rows per date are unbounded, so they are only aggregated or ranked with the dedicated operators.
"""
