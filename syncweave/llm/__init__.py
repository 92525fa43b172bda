"""Text operators for preparing language-model training data.

Every module holds one operator on DataFrames; ``queries`` applies each to the
stored tables. Operators split, shuffle and combine the work with Spark; numpy
helpers inside tasks only handle the rows of one batch.
"""
