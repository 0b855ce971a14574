"""Preparing text corpora for language-model training.

One module per operator.  Every operator takes and returns DataFrames; the
function at the end of each module that takes ``(spark, folder)`` applies it to
the tables of that folder and reports one compact row per document, page or
piece.

Rows travel through the operators as a struct, so columns of the caller never
clash with an operator's own.
"""
