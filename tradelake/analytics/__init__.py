"""Analytics implemented as DataFrame transformations. None of them write to the lake.

Silver inputs contain cleaned lines. Fact inputs contain the gold monthly totals, read from the lake
or computed with ``tradelake.analytics.facts``. Unless a function documents otherwise, strings are
compared as stored and lines are not deduplicated.
"""
