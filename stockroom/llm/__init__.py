"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operator with its own interface; ``jobs`` applies them to
the tables of a data folder. Python that runs inside tasks works on Arrow
batches of bounded size, and whatever a job has to keep between its steps goes
to the shared folder (see :mod:`stockroom.llm.common`).
"""
