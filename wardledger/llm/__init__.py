"""Text preprocessing for language models: extraction, filtering, deduplication, tokenization and sharding.

Each operator is a module of DataFrame transformations, and `jobs` applies them to a directory of
tables. The rest of the library does not depend on this package. See README.md in this directory.
"""
