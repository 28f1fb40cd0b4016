"""Token counts that follow edits without encoding whole texts again.

Each document keeps a segment tree over its words. A leaf is a run of words
that starts at a space, where every tokenizer of :class:`WordCache` starts a
new unit whatever stands before. Its characters and tokens are counted, and
each node above holds the sums of its two children; the root has the document's.

An edit finds its leaves by descending along the character sums. Only the text
of those leaves is encoded again, with the leaf before as context if the edit
touches the space that a leaf starts with. Then the sums above are renewed.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.tokens import WordCache, word_cache

LEAF_CHARACTERS = 256
LEAF_START = re.compile(r" (?=\S)")
TREE = "tree_chars array<int>, tree_tokens array<int>"


def _count(words: WordCache, text: str) -> int:
    return sum(map(len, words.words(text))) // 4 if text else 0


class TokenTree:
    """Character and token sums of one text; ``chars`` and ``tokens`` are heaps with the root at 1."""

    def __init__(self, chars: np.ndarray, tokens: np.ndarray):
        self.chars, self.tokens = chars, tokens
        self.first = len(chars) // 2  # the first leaf

    @classmethod
    def build(cls, text: str, words: WordCache) -> TokenTree:
        cuts, at = [0], 0
        while (start := LEAF_START.search(text, at + LEAF_CHARACTERS)) is not None:
            at = start.start()
            cuts.append(at)
        cuts.append(len(text))
        leaves = 1 << (len(cuts) - 2).bit_length()
        tree = cls(np.zeros(2 * leaves, np.int64), np.zeros(2 * leaves, np.int64))
        for leaf, (a, b) in enumerate(zip(cuts, cuts[1:]), start=leaves):
            tree.chars[leaf], tree.tokens[leaf] = b - a, _count(words, text[a:b])
        for node in range(leaves - 1, 0, -1):
            tree._renew(node)
        return tree

    def _renew(self, node: int) -> None:
        for sums in (self.chars, self.tokens):
            sums[node] = sums[2 * node] + sums[2 * node + 1]

    def find(self, position: int) -> tuple[int, int]:
        """The leaf that holds a character position (the last one with text at the end), and where it starts."""
        node, start = 1, 0
        position = min(position, int(self.chars[1]) - 1)
        while node < self.first:
            node *= 2
            if position - start >= self.chars[node]:
                start += int(self.chars[node])
                node += 1
        return node, start

    def edit(self, text: str, start: int, stop: int, replacement: str, words: WordCache) -> tuple[str, int]:
        """The text with ``start:stop`` replaced, and the number of characters encoded again."""
        if not text:
            first, begin, last, end = self.first, 0, self.first, 0
        else:
            first, begin = self.find(start)
            while begin and start < begin + 2:  # the leaf's own space may go, or stand before another character
                first, begin = self.find(begin - 1)
            last, end = self.find(max(start, stop - 1))
            end += int(self.chars[last])
            while stop >= end and end < len(text) and not LEAF_START.match(text, end):
                last, end = self.find(end)
                end += int(self.chars[last])
        region = text[begin:start] + replacement + text[stop:end]
        for sums in (self.chars, self.tokens):
            sums[first : last + 1] = 0
        self.chars[first], self.tokens[first] = len(region), _count(words, region)
        low, high = first // 2, last // 2
        while low:
            for node in range(low, high + 1):
                self._renew(node)
            low, high = low // 2, high // 2
        return text[:begin] + region + text[end:], len(region)


def with_token_trees(documents: DataFrame, tokenizer: str, text: str = "text") -> DataFrame:
    """``documents`` with each text's tree (``tree_chars``, ``tree_tokens``) and its root, ``n_tokens``.

    A null text counts as empty. Columns of these names are replaced.
    """
    kept = documents.drop("tree_chars", "tree_tokens", "n_tokens")

    def build(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = word_cache(tokenizer)
        for frame in frames:
            trees = [TokenTree.build(body or "", words) for body in frame[text]]
            yield frame.assign(
                tree_chars=[t.chars for t in trees], tree_tokens=[t.tokens for t in trees], n_tokens=[int(t.tokens[1]) for t in trees]
            )

    return kept.mapInPandas(build, _schema(kept, f"{TREE}, n_tokens long"))


def _schema(frame: DataFrame, more: str) -> str:
    own = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in frame.schema.fields)
    return f"{own}, {more}"


def apply_edits(counted: DataFrame, tokenizer: str, text: str = "text", edits: str = "edits") -> DataFrame:
    """``counted`` after its edits: new text, tree and ``n_tokens``, and ``n_encoded``, the characters encoded again.

    ``edits`` is an array of (start, stop, replacement) in code points of the
    text as it is, sorted and not overlapping; null stands for none. The result
    can be edited again.
    """
    kept = counted.drop("n_encoded")

    def renew(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = word_cache(tokenizer)
        for frame in frames:
            bodies, trees, encoded = [], [], []
            for body, chars, tokens, changes in zip(frame[text], frame["tree_chars"], frame["tree_tokens"], frame[edits]):
                tree, total = TokenTree(np.array(chars), np.array(tokens)), 0
                for change in [] if changes is None else reversed(list(changes)):  # from the end, so positions hold
                    body, some = tree.edit(body or "", change["start"], change["stop"], change["replacement"], words)
                    total += some
                bodies.append(body)
                trees.append(tree)
                encoded.append(total)
            yield frame.assign(
                **{text: bodies},
                tree_chars=[t.chars for t in trees],
                tree_tokens=[t.tokens for t in trees],
                n_tokens=[int(t.tokens[1]) for t in trees],
                n_encoded=encoded,
            )

    return kept.mapInPandas(renew, _schema(kept, "n_encoded long"))


def recount_edited(
    documents: DataFrame, tokenizer: str, edits_of: Callable[[str], list[dict]], id_col: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Counts of each text before and after the edits that ``edits_of`` finds in it, in one pass over the texts.

    Returns (id, n_tokens, n_edits, n_tokens_edited, n_encoded, tree_chars,
    tree_tokens) for every row, with the tree as it is after the edits. The
    result equals that of :func:`with_token_trees` and :func:`apply_edits` one
    after the other, but texts stay in a single Python worker a task. A null
    text counts as empty.
    """
    kept = documents.select(F.col(id_col).alias("id"), F.col(text).alias("text"))

    def recount(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = word_cache(tokenizer)
        for frame in frames:
            rows = []
            for body in frame["text"]:
                body = body or ""
                tree, edits, encoded = TokenTree.build(body, words), edits_of(body), 0
                before = int(tree.tokens[1])
                for change in reversed(edits):
                    body, some = tree.edit(body, change["start"], change["stop"], change["replacement"], words)
                    encoded += some
                rows.append((before, len(edits), int(tree.tokens[1]), encoded, tree.chars, tree.tokens))
            columns = ["n_tokens", "n_edits", "n_tokens_edited", "n_encoded", "tree_chars", "tree_tokens"]
            yield pd.concat([frame[["id"]].reset_index(drop=True), pd.DataFrame(rows, columns=columns)], axis=1)

    id_type = kept.schema["id"].dataType.simpleString()
    schema = f"id {id_type}, n_tokens long, n_edits long, n_tokens_edited long, n_encoded long, {TREE}"
    return kept.mapInPandas(recount, schema).withColumnRenamed("id", id_col)
