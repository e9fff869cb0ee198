"""Spatial operations on zones and pickup points, using only built-in expressions.

A zone is a set of linear rings. Containment follows the even-odd rule: a point is in a zone if it lies inside an odd
number of its rings and on none of them. Holes are outside, islands in holes are inside, and the boundary is excluded.
"""
