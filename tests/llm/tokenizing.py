"""Helpers that encode whole texts directly with the tokenizer libraries, and synthetic texts that are hard to chunk."""

import os
import random
from functools import cache

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from leaksift.llm.encoders import Encoder, load_encoder
from tests.llm.corpus import generate_prose

BYTES = "byte_bpe_50k.json"
PIECES = "piece_bpe_32k.model"
WORDS = "word_bpe_49k.json"

_FRAGMENTS = (
    *(
        " ",
        " ",
        " ",
        "  ",
        " " * 40,
        "\n",
        "\n\n",
        "\r\n",
        "\t",
        "\xa0",
        "\u2028",
        "\0",
        "\ufffd",
        "'",
        "'s",
        "'ll",
    ),
    *("the", "The", "tokenization", "é", "ß", "日本語", "🔑", "e\u0301"),
    *("12", "1234567", "a" * 33, "=" * 70, "-" * 9),
    *(
        "<|endoftext|>",
        "<|endof",
        "<s>",
        "</s>",
        "<unk>",
        "<0x0A>",
        ".",
        ", ",
        "!?",
        "http://example.org/a_b",
    ),
)


def get_tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def encoder(name: str, plain_specials: bool = False) -> Encoder:
    return load_encoder(get_tokenizer_path(name), plain_specials)


@cache
def library(
    name: str, plain_specials: bool = False
) -> Tokenizer | SentencePieceProcessor:
    if name == PIECES:
        return SentencePieceProcessor(model_file=get_tokenizer_path(name))
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    tokenizer.encode_special_tokens = plain_specials
    return tokenizer


def encode_with_library(
    name: str, text: str, plain_specials: bool = False
) -> list[int]:
    tokenizer = library(name, plain_specials)
    return (
        tokenizer.encode(text)
        if name == PIECES
        else tokenizer.encode(text, add_special_tokens=False).ids
    )


def generate_edge_case_texts(count: int, seed: int = 0) -> list[str]:
    """Return random mixes of whitespace, contractions, multibyte characters and special tokens, plus prose and long repeats."""
    rng = random.Random(seed)
    random_texts = [
        "".join(rng.choices(_FRAGMENTS, k=rng.choice([1, 3, 20, 400])))
        for _ in range(count)
    ]
    repetitive_texts = [
        "a" * 3001,
        " " * 2500,
        "x" + "=" * 4000 + " end",
        "ab" * 1500,
        "🔑" * 700,
        "\n" * 1999,
        "'s" * 900,
    ]
    return [
        *random_texts,
        generate_prose(rng, 2000),
        "mark ▁ ed" * 200,
        "▁",
        *repetitive_texts,
    ]
