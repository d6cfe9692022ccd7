"""Jobs that prepare text corpora for language-model training: sharding, tokenised output, token
counts, near-duplicate and repeated-passage removal, decontamination, scoring and packing.

Every operator takes DataFrames and returns DataFrames; documents are rows with ``doc_id`` and
``text``. Other columns are ignored unless an operator says that it keeps them.
"""
