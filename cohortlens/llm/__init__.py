"""Operators for preparing language-model training text at scale.

Nothing else in the library imports this package.
"""
