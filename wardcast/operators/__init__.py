"""DataFrame transformations. They never write tables or read the wall clock.

Most are lazy. Those that join through `skew` detect hot keys eagerly, and a few checkpoint a result.
"""
