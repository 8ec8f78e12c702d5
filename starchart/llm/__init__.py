"""Text corpus preparation for language model training: filter, deduplicate, mix, encode, archive.

Spark partitions and shuffles the data, and tasks process it in bounded chunks with NumPy and Arrow.
Nothing else in the library imports this package.
"""
