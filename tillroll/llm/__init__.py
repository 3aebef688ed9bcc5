"""Operators that turn raw documents into training data.

Each operator takes DataFrames and returns DataFrames; the function at the end
of each module applies it, with production parameters, to the tables of one
folder.
"""
