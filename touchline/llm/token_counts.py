"""Exact token counts of whole texts without materialising token ids.

Pieces are counted once per distinct pre-token, joined to each document's pre-tokens and summed.
A pre-token here is a run of non-blank characters: the tokenizers this serves drop white space and
never merge across it, so a text's count is the sum over its runs. The join happens inside each
task, between word hashes, so neither texts nor frequencies are shuffled.
"""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import DataFrame

from touchline.llm.arrow import with_computed
from touchline.llm.words import NOT_BLANK, Block, blocks, split_words

# Distinct pre-tokens whose counts a task keeps; beyond that it starts afresh.
KEPT = 2_000_000
BLOCK_BYTES = 4 << 20


class PieceCounts:
    """Counts per distinct pre-token, kept as sorted hashes with their counts."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.hashes, self.pieces = np.zeros(0, np.uint64), np.zeros(0, np.int64)

    def count(self, block: Block) -> np.ndarray:
        """Tokens of every text of a block."""
        words = split_words(block, NOT_BLANK, cased=True)
        distinct, first, which = np.unique(words.hashes, return_index=True, return_inverse=True)
        at = np.searchsorted(self.hashes, distinct)
        known = np.zeros(len(distinct), bool)
        inside = at < len(self.hashes)
        known[inside] = self.hashes[at[inside]] == distinct[inside]
        pieces = np.zeros(len(distinct), np.int64)
        pieces[known] = self.pieces[at[known]]
        new = np.flatnonzero(~known)
        if len(new):
            data = block.data.tobytes()
            texts = [data[a:b].decode() for a, b in zip(words.starts[first[new]].tolist(), words.ends[first[new]].tolist(), strict=True)]
            pieces[new] = [len(x) for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
            if len(self.hashes) > KEPT:
                self.hashes, self.pieces, at = self.hashes[:0], self.pieces[:0], np.zeros(len(distinct), np.int64)
            self.hashes = np.insert(self.hashes, at[new], distinct[new])
            self.pieces = np.insert(self.pieces, at[new], pieces[new])
        total = np.concatenate([[0], np.cumsum(pieces[which])])
        return np.diff(total[words.bounds])


_counters: dict[str, PieceCounts] = {}


def count_tokens(docs: DataFrame, tokenizer: str, folder: str | None = None, text: str = "text", into: str = "n_tokens") -> DataFrame:
    """``docs`` with the number of tokens of ``text`` in column ``into`` (replacing one of that name).

    ``tokenizer`` is a file of the tokenizers library whose pre-tokenizer drops white space, in
    ``folder`` or else in the folder that each executor's TOKENIZER_DIR names. Case counts as the
    library reads it, also in the strings of special tokens. No begin, end or padding tokens are added and nothing is cut; the
    strings of special tokens inside a text count as the library counts them. Null and empty texts
    have 0 tokens.
    """
    def compute():
        path = os.path.join(folder or os.environ["TOKENIZER_DIR"], tokenizer)
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        if path not in _counters:
            _counters[path] = PieceCounts(path)
        return lambda texts: [np.concatenate([_counters[path].count(block) for block in blocks(texts, BLOCK_BYTES)])]

    return with_computed(docs, text, {into: "long"}, compute)
