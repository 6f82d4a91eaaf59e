"""Token counts that follow edits without encoding whole texts again.

A text is split into pre-tokens, the pieces that a byte-pair tokenizer encodes
on their own.  Runs of pre-tokens are the leaves of a tree that sums their
token counts.  After an edit only the leaves that it touches, and one on each
side, are split and counted anew; the sums above them are updated and every
other leaf keeps its count.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator, Sequence
from functools import lru_cache

import pandas as pd
import regex
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How the byte-level vocabularies split a text into pre-tokens.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters that a leaf should hold at least.
LEAF_CHARS = 512

# Between a letter and a space before another letter, a pre-token always ends,
# whatever stands further left or right.  Leaves end only there.
_BREAK = regex.compile(r"(?<=\p{L})(?= \p{L})")


def with_edits(texts: DataFrame, edits: DataFrame) -> DataFrame:
    """``texts`` with an array column ``edits``, gathered from a table of edits by ``doc_id``.

    ``edits`` has ``doc_id``, ``start`` (characters before the edit),
    ``removed`` (characters that go) and ``added`` (text that comes).  Edits
    without a text are left out.
    """
    change = F.struct(F.col("start").cast("bigint").alias("start"), F.col("removed").cast("bigint").alias("removed"), "added")
    changes = edits.select(F.col("doc_id").alias("_for"), change.alias("_change"))
    changes = changes.groupBy("_for").agg(F.collect_list("_change").alias("edits"))
    return texts.drop("edits").join(changes, F.col("doc_id") == F.col("_for"), "left").drop("_for")


def edited_token_counts(texts: DataFrame, vocabulary: str) -> DataFrame:
    """Token counts of texts before and after their edits.

    ``texts`` has ``doc_id``, ``text`` and ``edits``, as from :func:`with_edits`.
    All places refer to the text as it was, so the last edit is applied first.
    ``vocabulary`` is the path of a file of byte-pair ranks; Spark hands it to
    the executors.

    Columns: ``doc_id``, ``tokens``, ``edited_tokens``, ``leaves`` of the tree
    and ``recounted``, the leaves that were counted again.  A null text counts
    as empty, places beyond its end mean its end, and null fields of an edit
    mean zero or nothing.  Every row gives a row.  Other columns are ignored.
    """
    texts.sparkSession.sparkContext.addFile(vocabulary)
    name = vocabulary.rstrip("/").rpartition("/")[2]

    @F.pandas_udf("tokens long, edited_tokens long, leaves long, recounted long")
    def counted(values: pd.Series, changes: pd.Series) -> pd.DataFrame:
        counter = _counter(SparkFiles.get(name))
        rows = [_followed(text or "", edits if edits is not None else (), counter) for text, edits in zip(values, changes)]
        return pd.DataFrame(rows, columns=["tokens", "edited_tokens", "leaves", "recounted"])

    whole = lambda value: F.coalesce(value, F.lit(0)).cast("bigint")
    edits = F.transform("edits", lambda e: F.struct(
        whole(e["start"]).alias("start"), whole(e["removed"]).alias("removed"), F.coalesce(e["added"], F.lit("")).alias("added")
    ))
    return texts.select("doc_id", counted("text", edits).alias("of")).select("doc_id", "of.*")


@lru_cache(maxsize=2)
def _counter(path: str) -> tiktoken.Encoding:
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def _followed(text: str, edits: Sequence[dict], counter: tiktoken.Encoding) -> tuple[int, int, int, int]:
    tree = SegmentTree(text, counter)
    before = tree.tokens
    changes = [(e["start"], e["removed"], e["added"]) for e in edits]
    recounted = sum(tree.edit(*change) for change in sorted(changes, reverse=True))
    return before, tree.tokens, len(tree), recounted


class SegmentTree:
    """A text as leaves of whole pre-tokens, with sums of characters and tokens above them."""

    def __init__(self, text: str, counter: tiktoken.Encoding):
        self._counter = counter
        self._build([_leaf(part, counter) for part in leaves(text)])

    def _build(self, found: list[tuple]) -> None:
        """Level 0 holds (characters, tokens, text) per leaf; a row above has the sums of up to 16 below."""
        self._levels: list[list] = [found]
        while len(self._levels[-1]) > 16:
            below = self._levels[-1]
            self._levels.append([_sum(below[i : i + 16]) for i in range(0, len(below), 16)])

    def __len__(self) -> int:
        return len(self._levels[0])

    @property
    def tokens(self) -> int:
        """Tokens of the whole text."""
        return sum(node[1] for node in self._levels[-1])

    @property
    def text(self) -> str:
        return "".join(leaf[2] for leaf in self._levels[0])

    def _find(self, place: int) -> tuple[int, int]:
        """The leaf that holds a character, and the characters before that leaf."""
        at, before = 0, 0
        for level in reversed(self._levels):
            while at < len(level) - 1 and before + level[at][0] <= place:
                before += level[at][0]
                at += 1
            if level is not self._levels[0]:
                at *= 16
        return at, before

    def edit(self, start: int, removed: int, added: str) -> int:
        """Replaces ``removed`` characters from ``start`` on; returns how many leaves were counted again."""
        size = sum(node[0] for node in self._levels[-1])
        start = min(max(start, 0), size)
        end = min(start + max(removed, 0), size)
        first, before = self._find(max(start - 1, 0))
        last, _ = self._find(end)
        # A neighbour on each side: what the edit joins to it may end elsewhere.
        if first:
            first -= 1
            before -= self._levels[0][first][0]
        last = min(last + 1, len(self) - 1)
        old = "".join(leaf[2] for leaf in self._levels[0][first : last + 1])
        parts = leaves(old[: start - before] + added + old[end - before :])
        fresh = [_leaf(part, self._counter) for part in parts]
        self._replace(first, last + 1, fresh)
        return len(fresh)

    def _replace(self, first: int, end: int, fresh: list[tuple]) -> None:
        """Puts new leaves in place of old ones and updates the sums above."""
        bottom = self._levels[0]
        if len(fresh) != end - first:
            # Leaves have moved: the rows above are sums of others now, but no text is read for them.
            self._build(bottom[:first] + fresh + bottom[end:])
            return
        bottom[first:end] = fresh
        for below, level in zip(self._levels, self._levels[1:]):
            first, end = first // 16, (end + 15) // 16
            level[first:end] = [_sum(below[16 * i : 16 * i + 16]) for i in range(first, end)]


def _leaf(text: str, counter: tiktoken.Encoding) -> tuple[int, int, str]:
    return len(text), len(counter.encode_ordinary(text)), text


def _sum(nodes: list[tuple]) -> tuple[int, int]:
    return sum(node[0] for node in nodes), sum(node[1] for node in nodes)


def leaves(text: str) -> Iterator[str]:
    """The text in pieces of at least :data:`LEAF_CHARS` characters that end where a pre-token must end."""
    start = 0
    while True:
        found = _BREAK.search(text, start + LEAF_CHARS)
        if not found:
            yield text[start:]
            return
        yield text[start : found.start()]
        start = found.start()
