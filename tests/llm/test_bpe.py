import os
import random

import pytest
import tiktoken

from orderflow.llm.bpe import SPLIT_PATTERN, EncodedText, Tokenizer, Vocabulary

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
LETTERS = "aäbct's re'll  \n\t\r=--é漢🎉<|endoftext|>0129the"


@pytest.fixture(scope="module")
def vocabulary():
    with open(RANKS, "rb") as file:
        return Vocabulary(file.read())


@pytest.fixture(scope="module")
def library(vocabulary):
    return tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=vocabulary.ranks, special_tokens={})


def some_text(most):
    return "".join(random.choice(LETTERS) for _ in range(random.randint(0, most)))


def test_ids_equal_those_of_the_library(vocabulary, library):
    random.seed(1)
    for text in [some_text(40) for _ in range(3000)] + ["x" * 5000, " " * 3000, "".join(random.choices("abcdef", k=20_000))]:
        ids = vocabulary.encode(text)
        assert ids == library.encode_ordinary(text)
        assert vocabulary.decode(ids) == text.encode()


def test_edits_equal_encoding_anew(vocabulary, library):
    random.seed(2)
    for _ in range(3000):
        text, new = some_text(25), some_text(4)
        start, end = sorted(random.randint(0, len(text)) for _ in range(2))
        edited = EncodedText(vocabulary, text).edit(start, end, new)
        assert edited.text == text[:start] + new + text[end:]
        assert edited.ids() == library.encode_ordinary(edited.text)
        assert edited.append(new).ids() == library.encode_ordinary(edited.text + new)


def test_columns(spark, library):
    texts = ["Hello  world", "", None, "naïve\n\n🎉", "word " * 3000]
    tokens = Tokenizer(spark, RANKS)
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    got = rows.withColumn("ids", tokens.encode(rows.text)).withColumn("back", tokens.decode("ids")).collect()
    for r in got:
        assert r.ids == library.encode_ordinary(r.text or "") and bytes(r.back) == (r.text or "").encode()
    assert rows.limit(0).select(tokens.encode(rows.text)).collect() == []


def test_documents_with_tokens(spark, library):
    random.seed(8)
    rows = [(i, random.choice([None, "", some_text(60)]), "own") for i in range(600)] + [(600, "word " * 20_000, "own")]
    docs = spark.createDataFrame(rows, "i int, text string, decoded string")
    found = {r.i: r for r in Tokenizer(spark, RANKS).with_tokens(docs, decoded=True).collect()}
    for i, text, _ in rows:
        assert found[i].token_ids == library.encode_ordinary(text or "") and found[i].decoded == (text or "").encode()
    assert Tokenizer(spark, RANKS).with_tokens(docs).columns == ["i", "text", "decoded", "token_ids"]
