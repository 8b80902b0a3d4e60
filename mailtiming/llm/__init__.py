"""Operators that prepare text corpora for language-model training.

Each module holds one operator as ``DataFrame -> DataFrame`` functions;
:mod:`mailtiming.llm.jobs` applies them to the tables of a data folder.
Nothing outside this subpackage imports it.
"""
