"""Text corpus preprocessing for language model training.

Each operator is a DataFrame transformation in its own module, and `queries` applies them to the
tables in a source directory. The rest of the library does not depend on this package.
"""
