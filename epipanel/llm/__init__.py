"""Operators that turn a raw text corpus into training data.

Each module holds one operator with a general interface, and the job of ``(spark, data_dir)`` that
applies it to a whole table of a data folder:

- ``quality_ranker``: document scores learnt from preference pairs
- ``permutation_index``: approximate nearest neighbours of vectors
- ``line_dedup``: removal of line passages seen earlier in the corpus
- ``source_mixing``: mixing sources to target weights
- ``packing``: cutting and packing documents into training sequences
- ``token_files``: token-id files with compressed document boundaries
- ``near_duplicates``: groups of documents with nearly equal fingerprints
- ``sharding``: shards of bounded size from a growing hash directory
- ``page_text``: the main text of web pages
- ``quality_rules``: a ledger of rule failures, and policies over it
- ``ranked_search``: the documents that best match a text, through vectors ordered by length
- ``token_counts``: token counts of documents, without the tokens
- ``conversation_repair``: the cheapest edits that make damaged conversations sound

Documents are rows with ``doc_id``, ``text`` and any further columns, which operators carry along.
"""
