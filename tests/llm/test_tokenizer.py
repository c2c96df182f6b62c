"""Tests that word-by-word encoding produces the same token IDs as encoding whole texts."""

import json
import sys
from functools import cache
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shelfrank.llm import recipe
from shelfrank.llm.tokenizer import Encoder, tokenizer_file
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_prose

WHITE_SPACE = [
    chr(codepoint) for codepoint in range(sys.maxunicode) if chr(codepoint).isspace()
]
PIECES = [
    *WHITE_SPACE,
    *" \n.,'sΣİé7\u0301\u180e\x01\x02",
    "'ll",
    "Word",
    "<|endoftext|>",
    " \x01",
    "×",
    "ß",
]
texts = st.lists(
    st.sampled_from([" ", "\n", "a", "."])
    | st.sampled_from(PIECES)
    | st.text(max_size=3)
).map("".join)

parametrize_tokenizers = pytest.mark.parametrize(
    "name", [recipe.RECORD_TOKENIZER, recipe.SEQUENCE_TOKENIZER]
)


def read_tokenizer_definition(name: str) -> str:
    return Path(tokenizer_file(name)).read_text(encoding="utf-8")


@cache
def both_encoders(name: str) -> tuple[Encoder, Tokenizer]:
    return Encoder(read_tokenizer_definition(name)), Tokenizer.from_str(
        read_tokenizer_definition(name)
    )


def assert_same_ids(encoder: Encoder, tokenizer: Tokenizer, batch: list) -> None:
    ids, offsets = encoder.encode(pa.array(["skipped", *batch], pa.string())[1:])
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in batch
    ]
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected


@parametrize_tokenizers
@settings(max_examples=400, deadline=None)
@given(st.lists(texts | st.none(), max_size=4))
def test_matches_reference_tokenizer_on_arbitrary_text(name, batch):
    assert both_encoders(name)[0].wordwise
    assert_same_ids(*both_encoders(name), batch)


@parametrize_tokenizers
def test_encodes_every_whitespace_character_before_space_or_newline(name):
    assert_same_ids(
        *both_encoders(name),
        [f"a{space}{suffix}b" for space in WHITE_SPACE for suffix in (" ", "\n", "  ")],
    )


@parametrize_tokenizers
def test_encodes_low_codepoints_before_period(name):
    assert_same_ids(
        *both_encoders(name), [f"a {chr(codepoint)}. b" for codepoint in range(0x800)]
    )


@parametrize_tokenizers
def test_cache_eviction_does_not_change_token_ids(name, monkeypatch):
    monkeypatch.setattr("shelfrank.llm.tokenizer.CACHE_BYTES", 20_000)
    for seed in range(4):
        assert_same_ids(
            *both_encoders(name), [generate_prose(seed, 2000), *EDGE_CASE_TEXTS]
        )


def test_falls_back_to_whole_text_encoding_when_tokenizer_merges_across_words():
    definition = json.loads(read_tokenizer_definition(recipe.SEQUENCE_TOKENIZER))
    definition["pre_tokenizer"] |= {"add_prefix_space": True, "use_regex": False}
    encoder = Encoder(json.dumps(definition))
    assert not encoder.wordwise
    assert_same_ids(
        encoder, Tokenizer.from_str(json.dumps(definition)), EDGE_CASE_TEXTS
    )
