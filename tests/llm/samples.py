"""Rows that several tests use."""

import os

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")

# Made up for the tests: odd texts of every kind, with repeated rows and ids.
ODD = [
    (1, "A plain text of a few words."), (2, None), (3, ""), (4, "   \n\t "), (5, "word " * 3000), (6, "x" * 5000),
    (7, "same text"), (8, "same text"), (8, "same text"), (None, "no id"), (9, "日本語 ñandú 😀 <|endoftext|> don't"),
    (10, "1 2 3 4 5 6 7 8 9 " * 400), (11, "!"), (12, "a\nb\na\nb\n"),
]
