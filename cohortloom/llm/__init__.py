"""Text corpus preprocessing for language model training, from web pages to token files.

Document DataFrames have ``doc_id`` (bigint) and ``text`` columns; page DataFrames have ``page_id``,
``url`` and ``html``. Null text is always treated as an empty string. The rest of the library does
not depend on this package.
"""
