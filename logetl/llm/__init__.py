"""Preparation of text corpora for language-model training.

Each module holds one operator on DataFrames; ``queries`` applies them to the
tables of a data folder. Common rules, unless an operator states otherwise:

* A null text counts as an empty text; every input row gives one output row.
* Repeated rows and repeated ids are separate rows with equal results.
* Input columns stay as they are. One whose name equals that of a result
  column (in any letter case) is replaced by the result.
"""
