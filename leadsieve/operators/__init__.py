"""Reusable DataFrame transformations and the fitted state of the scorecards."""
