"""Extract clean text from TEI XML.

Python is used only to tokenize the XML (``shredding``). Pruning, block selection and concatenation are array
expressions on each document's row (``blocks``), so extraction runs in a single pass without a shuffle.
"""
