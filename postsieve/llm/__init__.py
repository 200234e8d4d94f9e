"""Operators that prepare a text corpus for training language models.

Every operator takes a DataFrame with `doc_id` and `text` and reads only the columns it specifies,
so other columns have no effect, regardless of name. Null text is treated as empty, and empty input
produces empty output. Each operator documents how it handles null and duplicate ids.
"""
