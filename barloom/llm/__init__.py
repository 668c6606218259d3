"""Operators that prepare a text corpus for training language models.

All operators treat null text as an empty string. Offsets are zero-based Unicode code point positions, and
spans are end-exclusive. Operators that add columns preserve existing ones, overwriting any with the same name.
"""
