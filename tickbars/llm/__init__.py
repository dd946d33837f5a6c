"""Training-data operators: sharding, tokens, language, near-duplicates, secrets, page text, mixing.

Each module holds one operator with its own interface.  ``jobs`` applies them to the
tables of a folder and returns one DataFrame per job.
"""
