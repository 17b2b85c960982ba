"""Rewrite documents so that a model learns to fill in the middle.

A text is cut at two places between its tokens into prefix, middle and suffix, and
marked pieces are put in another order: suffix or prefix first, the middle last.
A token is a run of visible characters with the white space before it.

Cut places are drawn as numbers of tokens and must be turned into places in the text.
The text's bytes are split into blocks of fixed size.  A Fenwick tree over them holds
how many tokens end in each block and how many characters begin there.  A descent
through the tree finds the block of a cut and what stands before it; only that block
is then searched.  So memory grows with the number of blocks, not of tokens.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carlake.llm.shipping import ship_package

#: Bytes of a block.
BLOCK = 4096
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
_BLANK = np.zeros(256, dtype=bool)
_BLANK[[0x20, *range(0x09, 0x0E)]] = True


class FenwickTree:
    """Running sums of several counts per block, found by descent."""

    def __init__(self, counts: np.ndarray):
        """``counts`` has a row per block and a column per count."""
        self.size = len(counts)
        sums = np.vstack([np.zeros((1, counts.shape[1]), np.int64), np.cumsum(counts, axis=0)])
        at = np.arange(1, self.size + 1)
        # Node i holds the blocks from i without its lowest bit up to i.
        self._nodes = np.vstack([sums[:1], sums[at] - sums[at - (at & -at)]])

    def find(self, wanted: int) -> tuple[int, np.ndarray]:
        """The block in which the first count reaches ``wanted`` (from 1), and all counts before it."""
        at, before = 0, np.zeros(self._nodes.shape[1], np.int64)
        for bit in reversed(range(self.size.bit_length())):
            ahead = at + (1 << bit)
            if ahead <= self.size and before[0] + self._nodes[ahead, 0] < wanted:
                at, before = ahead, before + self._nodes[ahead]
        return at, before


class TokenPlaces:
    """Finds where the tokens of a text end."""

    def __init__(self, text: str):
        self._data = np.frombuffer(text.encode(), dtype=np.uint8)
        blocks = [self._marks(i) for i in range(0, len(self._data), BLOCK)]
        counts = np.array([[ends.sum(), begins.sum()] for ends, begins in blocks], dtype=np.int64).reshape(-1, 2)
        self.count = int(counts[:, 0].sum())
        self._tree = FenwickTree(counts)

    def _marks(self, start: int) -> tuple[np.ndarray, np.ndarray]:
        """For each byte of a block: does a token end with it, does a character begin with it."""
        part = self._data[start:start + BLOCK + 1]
        blank = _BLANK[part]
        ends = ~blank[:-1] & blank[1:]
        if start + BLOCK >= len(self._data):
            ends = np.r_[ends, True]  # the text's last byte ends a token, blank or not
        return ends, (part[:len(ends)] & 0xC0) != 0x80

    def characters(self, tokens: int) -> int:
        """How many characters the first ``tokens`` tokens have."""
        if tokens == 0:
            return 0
        block, (tokens_before, before) = self._tree.find(tokens)
        ends, begins = self._marks(block * BLOCK)
        last = np.flatnonzero(ends)[tokens - tokens_before - 1]
        return int(before + begins[:last + 1].sum())


def _cuts(text: pd.Series, one: pd.Series, other: pd.Series) -> pd.DataFrame:
    out = []
    for t, a, b in zip(text, one, other):
        places = TokenPlaces(t)
        a, b = sorted((a % (places.count + 1), b % (places.count + 1)))
        out.append((places.count, places.characters(a), places.characters(b)))
    return pd.DataFrame(out, columns=["n", "first", "second"])


def fill_in_middle(docs: DataFrame, share: int = 50, suffix_first: int = 80, seed: int = 42) -> DataFrame:
    """Each row as struct ``doc`` with its ``form``, ``output`` and where it was cut.

    ``share`` percent of the texts are rewritten, ``suffix_first`` percent of these in the
    form ``spm`` (suffix, prefix, middle), the others as ``psm``.  The rest is ``plain``: as
    it was, like all texts that are empty or hold one of the markers.  ``n`` is the number
    of tokens; ``prefix_chars`` and ``middle_chars`` are null if plain.  Everything follows
    from ``seed`` and ``doc_id``, so rows that repeat an id are cut by the same numbers.  A
    null text is taken as empty, a null id as an empty one.
    """
    ship_package(docs.sparkSession)
    cuts = F.pandas_udf(_cuts, "struct<n: long, first: long, second: long>")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    drawn = [F.conv(F.substring("digest", 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)]
    text = F.col("whole")
    marked = text.contains(PREFIX) | text.contains(SUFFIX) | text.contains(MIDDLE)
    form = (F.when((text == "") | marked | (drawn[2] % 100 >= share), "plain")
            .when(drawn[3] % 100 < suffix_first, "spm").otherwise("psm"))
    cut = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"),
        F.coalesce("text", F.lit("")).alias("whole"), digest.alias("digest")).select(
        "doc", "whole", form.alias("form"), cuts("whole", drawn[0], drawn[1]).alias("cut"))
    first, second = F.col("cut.first").cast("int"), F.col("cut.second").cast("int")
    prefix, middle = F.substring(text, F.lit(1), first), F.substring(text, first + 1, second - first)
    suffix = F.substring(text, second + 1, F.length(text))
    output = (F.when(F.col("form") == "plain", text)
              .when(F.col("form") == "psm", F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle))
              .otherwise(F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle)))
    rewritten = F.col("form") != "plain"
    return cut.select("doc", F.col("cut.n").alias("n"), "form", F.when(rewritten, F.col("cut.first")).alias("prefix_chars"),
                      F.when(rewritten, F.col("cut.second") - F.col("cut.first")).alias("middle_chars"),
                      output.alias("output"))


def restore(output: Column, form: Column) -> Column:
    """The text that an output of the given form was made from."""
    head, middle = F.substring_index(output, MIDDLE, 1), F.substring_index(output, MIDDLE, -1)

    def pieces(mark: str) -> tuple[Column, Column]:
        """What stands before and after the second marker; the first one has three characters."""
        return F.substring(F.substring_index(head, mark, 1), F.lit(4), F.length(head)), F.substring_index(head, mark, -1)

    (prefix, suffix), (late_suffix, late_prefix) = pieces(SUFFIX), pieces(PREFIX)
    return (F.when(form == "plain", output).when(form == "psm", F.concat(prefix, middle, suffix))
            .otherwise(F.concat(late_prefix, middle, late_suffix)))
