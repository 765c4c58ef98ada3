"""Encoding and packing against the tokenizers library and the rule written out; texts are made up."""

import numpy as np
import pytest
from tokenizers import Tokenizer
from tillwise.llm.encoder import text_encoder
from tillwise.llm.packing import Packer
from tillwise.llm.queries import vocabulary_path


def test_every_token_of_the_vocabulary_encodes_to_itself():
    library = Tokenizer.from_file(vocabulary_path())
    for number in range(library.get_vocab_size()):
        text = library.decode([number], skip_special_tokens=False)
        if "�" not in text:
            assert text_encoder(vocabulary_path()).encode(text).tolist() == [number]


def test_levels_follow_the_sum_of_squares():
    rng = np.random.default_rng(1)
    packer = Packer(12)
    for size in rng.integers(1, 12, 300).tolist():
        def squares(level, size=size):
            count = packer.count.copy()
            count[level] -= level > 0
            count[level + size] += level + size < 12
            return int((count ** 2).sum())

        open_levels = [0, *(h for h in range(1, 13 - size) if packer.count[h])]
        assert squares(packer.fill_level(size)) == min(map(squares, open_levels))
        packer.add(None, np.arange(size))


@pytest.mark.parametrize("max_open", [4, 4096])
def test_every_id_is_packed_once(max_open):
    rng = np.random.default_rng(2)
    docs = [rng.integers(0, 1000, n).astype(np.uint32) for n in [600] * 50 + [0, 1, 64, 128, 200] + rng.integers(1, 400, 200).tolist()]
    packer = Packer(64, first=7, max_open=max_open)
    for i, ids in enumerate(docs):
        packer.add(i, ids)
        assert packer.count.sum() <= max_open + 1
    packer.close()
    back, filled = [[] for _ in docs], {}
    for sequence, offset, (i, start, total, ids) in packer.take():
        assert offset == filled.get(sequence, 0) and total == len(docs[i]) and len(ids)
        filled[sequence] = offset + len(ids)
        back[i].append((start, ids))
    assert all(np.concatenate([np.array([]), *(x for _, x in sorted(b, key=lambda x: x[0]))]).tolist() == d.tolist() for b, d in zip(back, docs))
    assert all(n & (n - 1) == 0 and n <= 64 for n in filled.values()) and sum(n < 64 for n in filled.values()) <= 6
