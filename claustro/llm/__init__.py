"""Operators that prepare text, pages and vectors for language-model training.

Each module holds one operator, a DataFrame function with its own parameters, and
the job that applies it to a whole table of a data folder:

  language_id        language of a text by a byte convolutional network
  secret_scan        secrets in text, scanned once per distinct content and rule version
  line_dedup         lines that repeat, or nearly repeat, an earlier line
  vector_search      nearest neighbours by cross-polytope hashing
  license_scan       licence notices by patience alignment with templates
  page_text          main text of web pages as the best-scoring stretch of the page
  near_duplicates    groups of near-duplicate documents by Order MinHash
  piece_encoding     subword ids with the source bytes of every piece
  passage_dedup      passages that occur earlier in the corpus
  decontamination    benchmark questions in training text, also with changed values
  lexical_search     documents that match each query text best, by an index dealt out by term
  source_divergence  how far the words of each source differ from the rest of its language
  set_join           documents linked by shared word sequences, without a missed link
"""
