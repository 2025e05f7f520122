"""Jobs that turn raw document and conversation tables into training data.

Nothing else in the library imports this package.
"""
