"""Jobs that prepare text for training language models.

Each module holds one job over a table of documents or web pages; ``queries``
applies them to whole tables.  Nothing else in the library imports this package.
"""
