"""Test the decoder against the ``tokenizers`` library on random token IDs."""

import os
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from wardveil.llm.tokenizer import Decoder


@pytest.mark.parametrize("vocabulary", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_decode_matches_tokenizers_library(vocabulary):
    tokenizer_json = (Path(os.environ["TOKENIZER_DIR"]) / vocabulary).read_text(
        encoding="utf-8"
    )
    decoder = Decoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    shuffled_ids = np.random.default_rng(1).permutation(tokenizer.get_vocab_size())
    for ids in (shuffled_ids[:0], *np.array_split(shuffled_ids, 500)):
        assert decoder.decode(ids) == tokenizer.decode(
            ids.tolist(), skip_special_tokens=False
        )
