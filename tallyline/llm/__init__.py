"""Text corpus preprocessing for language model training.

Nothing else in tallyline depends on this package. Its operators are DataFrame transformations;
`queries` applies them to the tables in a data folder.
"""
