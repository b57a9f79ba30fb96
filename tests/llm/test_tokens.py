"""Token counts equal those of the tokenizer library, for whole texts."""

import random

import pytest
from tokenizers import Tokenizer

from tallyho.llm import tokens
from tables import documents, read, tokenizer, with_odd_rows

# Made-up texts with contractions, special strings, accents, digits, emoji and odd white space.
ODD = ["", " ", "It's we'll they'RE o'clock ''s 'tis", "<|endoftext|>a<|startoftext|> b<|endoftext|",
       "ΑΣ Σίσυφος İstanbul ﬁn été", "12345 3.14 ½ ²", "🙂🙂 日本語のテキスト", "a b c\x85d\x00e",
       "x" * 5000, "word " * 3000, "don't-stop!!!???...", "\n\n\t\r\n tail\n"]


def expected(texts):
    library = Tokenizer.from_file(tokenizer("word_bpe_49k.json"))
    library.no_truncation()
    library.no_padding()
    return [len(library.encode(text or "", add_special_tokens=False).ids) for text in texts]


def counted(docs):
    return {row.doc_id: row for row in tokens.document_tokens(docs, tokenizer("word_bpe_49k.json")).collect()}


def test_counts_of_odd_texts(spark):
    rng = random.Random(3)
    letters = "aeinst'S<|>. \n1é中🙂́"
    texts = ODD + ["".join(rng.choices(letters, k=rng.randint(1, 80))) for _ in range(400)]
    rows = counted(documents(spark, texts))
    assert [rows[i].n_tokens for i in range(len(texts))] == expected(texts)
    assert rows[8].n_bytes == 5000 and rows[9].over_limit and not rows[2].over_limit


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_counts_of_documents(spark, scale):
    docs = read(spark, "documents", scale)
    texts = sorted((row.doc_id or -1, row.text or "") for row in docs.collect())
    found = tokens.document_tokens(docs, tokenizer("word_bpe_49k.json")).collect()
    assert sorted((row.doc_id or -1, row.n_tokens) for row in found) == sorted(
        zip([i for i, _ in texts], expected([text for _, text in texts])))


def test_long_texts_are_cut_only_between_words():
    text = "one two  three\nfour " * 50
    parts = list(tokens.pieces(text, 37))
    assert "".join(parts) == text and len(parts) > 10 and all(part[0] in " \no" for part in parts)


def test_null_repeated_and_no_rows(spark):
    docs = with_odd_rows(documents(spark, ["a b", "c", None]))
    rows = tokens.document_tokens(docs, tokenizer("word_bpe_49k.json")).collect()
    assert sorted((row.doc_id if row.doc_id is not None else -1, row.n_tokens) for row in rows) == [
        (-1, 0), (0, 2), (1, 1), (1, 1), (2, 0)]
    assert tokens.document_tokens(docs.limit(0), tokenizer("word_bpe_49k.json")).count() == 0
