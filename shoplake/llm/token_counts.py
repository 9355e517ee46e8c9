"""Count the tokens of documents without encoding them.

The distinct words of a batch form a trie, walked in sorted order.  At every
node, dynamic programming holds how the bytes from the root to the node are
encoded: the number of tokens and the last token.  Words with a common prefix
share those states, and the state at a word's end is its count.

The public vocabularies are byte-pair encodings, which carry no unigram
probabilities.  The forward step is therefore the one that reproduces their
encoding: a prefix ends in the one token that byte-pair merging would leave
next to the last token of the shorter prefix.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from shoplake.llm.vocabulary import CHUNK, PRETOKEN, added_tokens, byte_tokens


class WordCounter:
    """Token counts of words under a byte-level BPE vocabulary.

    Token ids above the single bytes must follow the order of the merges."""

    def __init__(self, tokens: dict[bytes, int]):
        self.rank = {t: (i if len(t) > 1 else -1) for t, i in tokens.items()}
        self.longest = max(map(len, tokens), default=1)
        self.stays: dict[tuple[bytes, bytes], bool] = {}

    def merged(self, data: bytes) -> list[bytes]:
        """Byte-pair encoding by its definition: merge the pair of lowest rank,
        leftmost first, until none is left."""
        parts = [data[i : i + 1] for i in range(len(data))]
        while len(parts) > 1:
            ranks = [self.rank.get(a + b, 1 << 40) for a, b in zip(parts, parts[1:])]
            low = min(ranks)
            if low == 1 << 40:
                break
            at = ranks.index(low)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def neighbours(self, left: bytes, right: bytes) -> bool:
        """Whether merging leaves the two tokens side by side; at the start of
        a word, where ``left`` is empty, whether it makes ``right`` at all."""
        key = (left, right)
        found = self.stays.get(key)
        if found is None:
            if len(self.stays) > 500_000:
                self.stays.clear()
            found = self.stays[key] = self.merged(left + right) == [t for t in (left, right) if t]
        return found

    def counts(self, words: Iterable[bytes]) -> dict[bytes, int]:
        """Number of tokens of every word."""
        out: dict[bytes, int] = {}
        # The path from the root: tokens up to a node, and the last of them.
        count, last, path = [0], [b""], b""
        rank, stays, longest = self.rank, self.stays, self.longest
        for word in sorted(words):
            shared = 0
            for a, b in zip(path, word):
                if a != b:
                    break
                shared += 1
            del count[shared + 1 :], last[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                for start in range(max(0, end - longest), end):
                    token = word[start:end]
                    if token in rank:
                        before = last[start]
                        if stays.get((before, token)) or self.neighbours(before, token):
                            count.append(count[start] + 1)
                            last.append(token)
                            break
            path = word
            out[word] = count[-1]
        return out


@lru_cache(maxsize=2)
def _counter(path: str) -> WordCounter:
    return WordCounter(byte_tokens(path))


def count_tokens(
    docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Returns id_col, n_words (chunks of text that are split at white space)
    and n_tokens for every row.

    n_tokens equals the length of the tokenizer's encoding, to which it adds no
    special tokens; one that the text holds literally counts as one.  NULL and empty texts have none.  The tokenizer is a byte-level
    BPE file whose vocabulary uses the common split pattern."""
    schema = StructType(
        [
            StructField(id_col, docs.schema[id_col].dataType),
            StructField("n_words", LongType()),
            StructField("n_tokens", LongType()),
        ]
    )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import regex

        pretokens = regex.compile(PRETOKEN).findall
        counter = _counter(tokenizer_file)
        literals = sorted(added_tokens(tokenizer_file), key=len, reverse=True)
        added = re.compile("|".join(map(re.escape, literals)) or "(?!)")
        for whole in batches:
            for at in range(0, whole.num_rows, 2048):
                batch = whole.slice(at, 2048)
                texts = [t or "" for t in batch.column(1).to_pylist()]
                split = [CHUNK.findall(t) for t in texts]
                n_words, n_added = [len(s) for s in split], [0] * len(split)
                for i, t in enumerate(texts):
                    if added.search(t):
                        between = added.split(t)
                        n_added[i] = len(between) - 1
                        split[i] = [c for part in between for c in CHUNK.findall(part)]
                parts = {c: [p.encode() for p in pretokens(c)] for c in {c for s in split for c in s}}
                known = counter.counts({p for ps in parts.values() for p in ps})
                size = {c: sum(map(known.__getitem__, ps)) for c, ps in parts.items()}
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0),
                        pa.array(n_words, pa.int64()),
                        pa.array([sum(map(size.__getitem__, s), n) for s, n in zip(split, n_added, strict=True)], pa.int64()),
                    ],
                    names=schema.names,
                )

    return docs.select(id_col, F.col(text_col).cast("string")).mapInArrow(count, schema)
