"""Jobs over text corpora for language-model training data.

The jobs read the tables ``documents``, ``embeddings``, ``benchmark`` and
``conversations``. Nothing outside this package depends on it.
"""
