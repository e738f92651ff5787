"""Operators that prepare text corpora for language-model training.

Each module holds one operator: archives of crawled pages (`warc`),
near-duplicate detection (`simhash`), licence scans (`licenses`), source
mixing (`mixing`), quality rules (`quality_rules`), language identification
(`language`), secret scans (`secrets`), benchmark decontamination
(`decontamination`), repeated-passage removal (`repeats`) and token output
(`tokens`). They take DataFrames and column names; the ``*_job`` functions
apply them to the corpus tables of one folder.
"""
