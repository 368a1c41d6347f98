"""Test that word-by-word encoding matches each library's token IDs for the full text."""

import os
import random
import string

import pyarrow as pa
import pytest
from pyspark import cloudpickle
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from leaksift.llm import encoders
from leaksift.llm.jobs import BYTE_TOKENIZER, PIECE_TOKENIZER

TEXT_FRAGMENTS = [
    *string.punctuation,
    *" \t\r\n",
    *"as7é語🔑",
    " the",
    "don",
    "'t",
    "'ll",
    "\n\n",
    "  ",
    "<s>",
    "<|endoftext|>",
]


def encode_unchunked(path, texts):
    if path.endswith(".model"):
        return SentencePieceProcessor(model_file=path).encode(texts)
    return [
        encoded.ids
        for encoded in Tokenizer.from_file(path).encode_batch(
            texts, add_special_tokens=False
        )
    ]


@pytest.mark.parametrize(
    "names", [[BYTE_TOKENIZER], [PIECE_TOKENIZER], [BYTE_TOKENIZER, PIECE_TOKENIZER]]
)
def test_splitting_on_punctuation_and_newlines_preserves_ids_on_cache_overflow(
    monkeypatch, names
):
    monkeypatch.setattr(encoders, "_WORDS_REMEMBERED", 500)
    rng = random.Random(0)
    paths = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in names]
    loaded_encoders = list(map(encoders.load_encoder, paths))
    caching_encoder = encoders.CachingWordEncoder(loaded_encoders)
    prefix = loaded_encoders[-1].prefix
    for _ in range(3):
        texts = [
            prefix
            + "".join(
                rng.choices(TEXT_FRAGMENTS + TEXT_FRAGMENTS[-18:], k=rng.randint(1, 30))
            )
            for _ in range(2000)
        ]
        for ids, encoder, path in zip(
            caching_encoder.encode(pa.array(texts)), loaded_encoders, paths, strict=True
        ):
            assert ids.to_pylist() == encode_unchunked(
                path, [text.removeprefix(encoder.prefix) for text in texts]
            )


def pickle_round_trip(encoder):
    return cloudpickle.loads(cloudpickle.dumps(encoder))


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, PIECE_TOKENIZER])
def test_worker_tasks_share_tokenizer_instance(name):
    encoder = encoders.load_encoder(os.path.join(os.environ["TOKENIZER_DIR"], name))
    assert (
        pickle_round_trip(encoder).open_library()
        is pickle_round_trip(encoder).open_library()
    )


def test_same_file_with_different_options_loads_separate_tokenizers():
    path = os.path.join(os.environ["TOKENIZER_DIR"], BYTE_TOKENIZER)
    special_token = pa.array(["<|endoftext|>"])
    default_encoder, plain_text_encoder = (
        pickle_round_trip(encoders.load_encoder(path, option))
        for option in (False, True)
    )
    assert (
        len(default_encoder.encode(special_token)[0])
        == 1
        < len(plain_text_encoder.encode(special_token)[0])
    )
