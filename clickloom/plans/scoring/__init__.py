"""Jobs that score a table with a saved model.

Each job loads the model, validates its dimensions and writes the ``predictions`` table. Values
without saved weights default to zeros, and each row is scored independently.
"""
