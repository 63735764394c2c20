"""Operators that prepare text corpora for training language models.

Each module holds one operator, its general interface and the query that
applies it to a folder of tables. Intermediate tables go to the shared folder
named by ``spark.checkpoint.dir``.
"""
