"""Operators that turn crawled documents and web pages into training data for a language model.

Documents have a bigint `doc_id` and a `text` column, and some operators also need `lang` or
`source`. Pages have `page_id`, `url` and `html`. Reporting operators return only their own output
columns, one row per input row. Filtering operators preserve all input columns, regardless of name.

Nothing else in the library depends on this package.
"""
