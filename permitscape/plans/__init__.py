"""DataFrame transformations that build the city's tables and reports.

Reading sources and writing outputs is handled by ``permitscape.jobs``.
"""
