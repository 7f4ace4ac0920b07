"""Texts with the odd cases that every operator has to stand, made up for the tests."""

ODD_TEXTS = [
    None,
    "",
    " ",
    "\n\n \t",
    "word",
    "Word word. WORD, don't  stop\nword",
    " leading and trailing ",
    "▁ a▁ ▁b  c",
    "naïve café — “quoted” ﬁ İstanbul ΣΑΣ",
    "日本語のテキスト。 Ещё слово",
    "a\x00b \x1f c\x0bd\x0ce\r\nf",
    "<s> </s> <|endoftext|> <|ENDOFTEXT|> x<|endoftext|>y <unk>",
    "é ́ a ̈",
    "long " * 3000 + "end",
    "x" * 5000,
    "word",
]


def documents(spark, texts=ODD_TEXTS, **more):
    """A documents table of ``texts``; ``more`` gives further columns, as lists."""
    names = ["doc_id", "text", "lang", "source", "n_chars", *more]
    rows = [(i, t, "en", "s", len(t or ""), *(more[m][i] for m in more)) for i, t in enumerate(texts)]
    kinds = "doc_id long, text string, lang string, source string, n_chars long"
    if not more:
        return spark.createDataFrame(rows, kinds)
    return spark.createDataFrame(rows, names)
