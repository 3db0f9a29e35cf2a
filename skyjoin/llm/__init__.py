"""Jobs that prepare text for language-model training.

Each module holds one operator with a general interface and a thin query
that runs it over the tables of one folder.  Nothing outside this package
imports it.
"""
