"""Preparing text corpora for language-model training: deduplication, search, chat
formatting, private data, scoring, packing, language identification and tokens.

Every operator takes DataFrames and names of the id and text columns, so tables with
other columns, in any order, can be passed as they are. The ``*_job`` functions apply an
operator to the tables of one source folder."""
