"""Tests that the encoder's fast paths produce the same token IDs as the tokenizers library."""

import random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from leafcast.llm.queries import PACKING_TOKENIZER, tokenizer_path
from leafcast.llm.tokenizing import TextEncoder


def assert_same_ids(encoder, tokenizer, texts):
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [ids.tolist() for ids in encoder.encode(pa.array(texts))] == expected


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, "byte_bpe_50k.json"])
def test_token_ids_match_reference_tokenizer(corpus_texts, name):
    rng = random.Random(0)
    fragments = [*map(chr, range(0x180)), *" .,aeT" * 30, "'s", "́", "Σ"]
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(5000)
    ]
    encoder, tokenizer = (
        load(tokenizer_path(name)) for load in (TextEncoder, Tokenizer.from_file)
    )
    assert (encoder.goes_by_words and encoder.goes_by_letters) == (
        name == PACKING_TOKENIZER
    )
    for texts in (
        [""],
        ["only plain words."],
        list(corpus_texts.values()),
        random_texts,
    ):
        assert_same_ids(encoder, tokenizer, texts)


def test_added_token_is_matched_inside_words(tmp_path):
    tokenizer = Tokenizer.from_file(tokenizer_path(PACKING_TOKENIZER))
    path = f"{tmp_path}/own.json"
    tokenizer.add_tokens(["qzx"])
    tokenizer.save(path)
    assert_same_ids(TextEncoder(path), tokenizer, ["qzx and unqzxed."])
