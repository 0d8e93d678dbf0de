import random

import pyarrow as pa

from touchline.llm import words


def test_long_texts_are_split_alike(monkeypatch):
    """Parts end between words, also where a word is longer than a part or a text ends inside one."""
    rng = random.Random(1)
    texts = ["".join(rng.choices("ab \n", k=5000)), "x" * 700, " " * 300, "", "ende", "anfang " + "y" * 450 + " z"]
    whole = [words.split_words(b, words.NOT_BLANK) for b in words.blocks(pa.array(texts))]
    monkeypatch.setattr(words, "BLOCK_BYTES", 100)
    parts = [words.split_words(b, words.NOT_BLANK) for b in words.blocks(pa.array(texts), 1 << 20)]
    for name in ("hashes", "starts", "ends", "bounds"):
        assert getattr(whole[0], name).tolist() == getattr(parts[0], name).tolist()
    assert parts[0].counts.tolist() == [len(t.split()) for t in texts]
