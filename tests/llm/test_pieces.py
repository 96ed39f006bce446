"""Texts encoded piece by piece have the ids that the library gives for the whole texts."""

import json

import pytest
from tokenizers import Tokenizer

from starsync.llm.common import tokenizer_path
from starsync.llm.pieces import library_table

PLAIN = ["", " a", "x  y\n z", "plain words here, again words", "é ́x \t", "　 a b "]


@pytest.mark.parametrize("special", [True, False])
@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@pytest.mark.parametrize("texts", [[], PLAIN, [*PLAIN, "<|endoftext|> hi <|endoftext|>"], [f"new{i} word{i}" for i in range(100)]])
def test_pieces_have_the_ids_of_whole_texts(tmp_path, name, special, texts):
    path = tokenizer_path(name)
    if not special:
        with open(path, encoding="utf-8") as file:
            spec = json.load(file) | {"added_tokens": []}
        path = str(tmp_path / name)
        (tmp_path / name).write_text(json.dumps(spec), encoding="utf-8")
    ids, lengths = library_table(path).ids(texts)
    expected = [x.ids for x in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]
    assert lengths.tolist() == [len(x) for x in expected]
    assert ids.tolist() == [i for x in expected for i in x]
