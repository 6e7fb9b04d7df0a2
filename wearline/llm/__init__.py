"""Prepare text corpora for language model training.

Documents have an integer `doc_id` and a `text`. All operators treat null text as empty and invalid
UTF-8 bytes as U+FFFD, and return an empty result for empty input. When an operator passes input
columns through, a result column replaces any input column of the same name.
"""
