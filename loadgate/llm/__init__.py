"""Operations that turn a table of documents into training data for language models.

Each module holds one operation over a ``documents`` table (``doc_id``,
``text``, ``lang``, ``source``, ``n_chars``): a general operator that
takes DataFrames, and a report function that takes ``(spark, data_dir)``,
reads the tables there and returns one row per document.
"""
