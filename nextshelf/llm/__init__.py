"""Text corpus preprocessing for language model training.

The operators take a DataFrame of documents with an integer ``doc_id`` and a string ``text``. Mixing
also reads ``source``, and training the language identifier reads ``lang``. Other columns pass
through unchanged unless an output column of the same name overwrites them. Several operators scan
their input more than once, so pass a materialized table. Nothing else in the library depends on
this package.
"""
