"""Training-data operators: search, packing, filtering, dedup, privacy, mixing.

Each module holds one operator as a function over DataFrames; ``queries``
applies every operator to the landed tables.
"""
