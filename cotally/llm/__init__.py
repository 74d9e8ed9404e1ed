"""Operators that turn a web corpus into training data for language models.

This subpackage depends on the rest of the library, but not vice versa.
"""
