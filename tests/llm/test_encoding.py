from __future__ import annotations

import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from ledgerlens.llm.encoding import BYTE_TOKENIZER, WORD_TOKENIZER, encoder, tokenizer_path


@pytest.mark.parametrize(("name", "keeps_spaces"), [(BYTE_TOKENIZER, True), (WORD_TOKENIZER, False)])
def test_ids_are_those_of_the_tokenizer(name, keeps_spaces):
    # Made-up strings, thrown together from letters, stops, odd white space and a control string.
    pieces = [*"aBc  ..,,\n\n'ts9é!É", " \n", "\t", "<|endoftext|>", "\u00a0", "\u2028", "中", "word", "'ll", "\r\n", "\x1c", "ß", "İ"]
    draw = random.Random(1)
    texts = ["".join(draw.choices(pieces, k=draw.randint(0, 14))) for _ in range(20_000)]
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    expected = [encoding.ids for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)]
    found = [np.frombuffer(ids, dtype="<u4").tolist() for ids in encoder(name, keeps_spaces).encode_batch(texts)]
    assert found == expected
