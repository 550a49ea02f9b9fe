"""Operators that prepare text for language-model training.

Each module holds one operator with a general interface; ``queries`` applies
them to the text tables with their standard parameters.
"""
