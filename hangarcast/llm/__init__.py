"""Operators that prepare a text corpus for training language models.

* ``warc`` and ``main_text``: web archive parsing and main content extraction.
* ``language`` and ``quality``: language identification and quality models for document filtering.
* ``simhash`` and ``passages``: near-duplicate detection for documents and passages.
* ``contamination`` and ``personal_data``: benchmark text and PII to exclude from training.
* ``pieces``: SentencePiece tokenization with BPE dropout.
* ``top_k``: exact inner-product search over embeddings.
* ``queries``: each operator applied to a directory of corpus tables.

Unlike the rest of the library, these operators run NumPy inside Spark tasks, so executors need
the ``llm`` extra installed. Nothing outside this subpackage imports it.
"""
