"""Text-corpus preparation on Spark: cleaning, deduplication, tokens, archives.

Each module holds one operator that takes and returns DataFrames; ``queries``
applies them to the stored corpus tables. Nothing else in the library imports
this package.
"""
