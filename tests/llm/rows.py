"""Small documents that the tests build, odd ones included."""

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts, first=0, **columns):
    """Rows of ``(doc_id, text)`` or plain texts as a documents table."""
    rows = [t if isinstance(t, tuple) else (first + n, t) for n, t in enumerate(texts)]
    return spark.createDataFrame([(i, t, "en", "made-up", len(t or "")) for i, t in rows], SCHEMA)


def odd_texts(words):
    """Null, empty, blank, one-word, repeated and very long texts around ``words``."""
    return [None, "", "   \n", words[0], " ".join(words), " ".join(words), " ".join(words * 2000),
            "é" * 5000, "\x00 ퟿ 漢字 👍🏽", " ".join(reversed(words))]
