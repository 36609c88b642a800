"""Feature engineering: build model inputs from flight lists, summaries and lookup tables.

Steps that learn from the data separate fitting from transforming, so their fitted state can be saved
with a model and applied unchanged to new flights.
"""
