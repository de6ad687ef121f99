"""Operators that prepare text corpora for training language models.

Every operator takes a DataFrame of documents, by default with the columns ``doc_id`` and ``text``,
reads only the columns it names and returns a new DataFrame, so further input columns never clash
with its own. Null texts count as empty texts unless an operator says otherwise.
"""
