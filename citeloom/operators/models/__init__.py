"""Models that fill gaps in the metadata: missing tags, missed papers, page counts and topics.

Each model is fitted from statistics aggregated in Spark. These have a fixed size, independent of
the corpus, so inference takes a single pass with no shuffle.
"""
