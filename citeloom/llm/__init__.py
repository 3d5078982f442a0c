"""Prepare text corpora for language-model training: extract, filter, deduplicate, scrub, mix and count.

Unless documented otherwise, an operator returns one row per input row, including duplicates, and an empty
input produces an empty result. Null text is treated as an empty string. Other input columns pass through
unchanged regardless of their names, except that an output column replaces an input column of the same name.
"""
