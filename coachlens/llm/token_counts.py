"""Token counts of whole texts under a byte-pair vocabulary, without making the tokens.

A text starts as one symbol per character. A heap gives the best-ranked pair of
neighbours, a linked list joins them, and every merge makes the text one token
shorter. Characters that the vocabulary lacks never merge and count one token
per UTF-8 byte. Two characters that stand side by side in no entry of the
vocabulary can never be joined, so a text is counted in the parts between them,
and the counts of short parts are remembered within a task.

Defined cases: a null or empty text has no bytes and no tokens; strings that
look like special tokens are ordinary text; equal rows give equal results, one
each; an empty table gives an empty result; columns other than doc_id and text
are not read. A vocabulary that this count can't follow (with unused entries, or
without single bytes) is refused.
"""

from __future__ import annotations

import os
import re
from heapq import heapify, heappop, heappush

import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BooleanType, LongType, StructType

from coachlens.llm.texts import map_texts, read_corpus

#: Texts with more tokens don't fit one training sequence.
SEQUENCE_TOKENS = 4096
#: Parts up to this length are remembered, and so many of them.
SHORT_PART, REMEMBERED = 40, 500_000
SPACE = "▁"
PLACE_BITS = 40

RESULT = StructType().add("n_bytes", LongType()).add("n_tokens", LongType()).add("over_limit", BooleanType())


def merged_count(part: str, ranks: dict[str, int]) -> int:
    """The number of symbols left of a text when no two neighbours can be joined any more.

    The best rank is joined first, from left to right where ranks are equal.
    """
    n = len(part)
    after, before = list(range(1, n + 1)), list(range(-1, n))
    heap = [ranks[part[i : i + 2]] << PLACE_BITS | i for i in range(n - 1) if part[i : i + 2] in ranks]
    heapify(heap)
    symbols = n
    while heap:
        best = heappop(heap)
        left = best & (1 << PLACE_BITS) - 1
        right = after[left]
        # An entry is out of date if its symbols have been joined with others; a joined right one points past the end.
        if right >= n or ranks.get(part[left : after[right]]) != best >> PLACE_BITS:
            continue
        end = after[left] = after[right]
        after[right] = n
        symbols -= 1
        if end < n:
            before[end] = left
            if (rank := ranks.get(part[left : after[end]])) is not None:
                heappush(heap, rank << PLACE_BITS | left)
        if (first := before[left]) >= 0 and (rank := ranks.get(part[first:end])) is not None:
            heappush(heap, rank << PLACE_BITS | first)
    return symbols


class TokenCounter(dict):
    """Counts tokens by a SentencePiece byte-pair model. As a dictionary it remembers the counts of short parts."""

    def __init__(self, model: bytes):
        super().__init__()
        self.model = model
        self.normaliser = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = [i for i in range(self.normaliser.get_piece_size())
               if not (self.normaliser.is_control(i) or self.normaliser.is_unknown(i) or self.normaliser.is_byte(i))]
        pieces = self.normaliser.id_to_piece(ids)
        scores = self.normaliser.get_score(ids)
        place = {score: rank for rank, score in enumerate(sorted(set(scores), reverse=True))}
        self.ranks = {piece: place[score] for piece, score in zip(pieces, scores)}
        self.characters = {piece for piece in pieces if len(piece) == 1}
        self.neighbours = {piece[i : i + 2] for piece in pieces for i in range(len(piece) - 1)}
        has_bytes = any(map(self.normaliser.is_byte, range(self.normaliser.get_piece_size())))
        if not has_bytes or any(map(self.normaliser.is_unused, ids)) or set("".join(pieces)) - self.characters:
            raise ValueError("the vocabulary must have single bytes, every character of its entries, and no unused entries")
        # Where no entry joins a character with a space after it, words can be counted one by one.
        joined = any(pair[1] == SPACE != pair[0] for pair in self.neighbours)
        self.words = re.compile(r"(?s).+" if joined else f"{SPACE}*[^{SPACE}]+|{SPACE}+")

    def __reduce__(self):
        return TokenCounter, (self.model,)

    def __missing__(self, part: str) -> int:
        """The tokens of a part: of each stretch whose neighbours all stand side by side in some entry."""
        cuts = [0, *(i + 1 for i in range(len(part) - 1) if part[i : i + 2] not in self.neighbours), len(part)]
        count = 0
        for a, b in zip(cuts, cuts[1:]):
            if b - a > 1:
                count += merged_count(part[a:b], self.ranks)
            else:
                count += 1 if part[a:b] in self.characters else len(part[a:b].encode())
        if len(part) <= SHORT_PART:
            if len(self) >= REMEMBERED:
                self.clear()
            self[part] = count
        return count

    def count(self, text: str) -> int:
        return sum(map(self.__getitem__, self.words.findall(self.normaliser.normalize(text)))) if text else 0

    def measure(self, text: str) -> tuple[int, int, bool]:
        """The columns of ``RESULT`` for one text."""
        tokens = self.count(text)
        return len(text.encode()), tokens, tokens > SEQUENCE_TOKENS


def count_tokens(docs: DataFrame, model_path: str) -> DataFrame:
    """doc_id, n_bytes, n_tokens and over_limit of every document. The model file is read on the driver only."""
    with open(model_path, "rb") as file:
        counter = TokenCounter(file.read())
    return map_texts(docs, ["doc_id"], RESULT, counter.measure)


def document_token_counts(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Token counts of the whole documents table, by default under the 32,000-piece vocabulary in ``TOKENIZER_DIR``."""
    return count_tokens(read_corpus(spark, data_dir), model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
