"""Column expressions: label decoding, keyword classification, display
formatting, searchable text and round histogram bins."""
