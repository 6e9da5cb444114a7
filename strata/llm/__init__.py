"""Operators for preparing language-model training data at corpus scale.

Each module holds one operator with its own general interface and a ``run_*``
function that applies it to the tables of one folder.
"""
