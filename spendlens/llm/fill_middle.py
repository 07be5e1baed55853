"""Fill-in-the-middle rearrangement of texts, so that a model learns to write missing parts.

A text is cut into prefix, middle and suffix at two random units (a run of letters A-Z,
or any other single character), and the middle is moved to the end behind marks. Texts
are laid end to end and divided into blocks of fixed length. Two Fenwick trees hold the
units and the characters of the blocks. A descent by halving steps finds the block of a
cut, and only that block is searched for the boundary. Spark then builds the output from
the two places, so texts aren't sent back from Python.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.llm.textops import slices

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
ANY_MARK = "<[PSM]>"
#: Bytes of text in a block.
BLOCK = 256
CUTS = "n long, prefix_chars long, middle_chars long"


def fenwick(counts: np.ndarray) -> np.ndarray:
    """Tree over ``counts``: node i holds the sum of the last ``i & -i`` of the first i counts."""
    sums = np.concatenate([[0], np.cumsum(counts)])
    at = np.arange(len(sums))
    return sums - sums[at & (at - 1)]


class TextBlocks:
    """Units and characters of successive texts, counted by block."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray):
        blocks = len(data) // BLOCK + 1
        letter = ((data | 32) >= 97) & ((data | 32) <= 122)
        chars, units = np.zeros((2, blocks * BLOCK), bool)
        chars[:len(data)] = (data & 0xC0) != 0x80
        units[:len(data)] = chars[:len(data)]
        units[1:len(data)] &= ~(letter[1:] & letter[:-1])
        units[bounds[bounds < len(data)]] = True
        self.flags = {"chars": chars.reshape(blocks, BLOCK), "units": units.reshape(blocks, BLOCK)}
        self.trees = {name: fenwick(flags.sum(1)) for name, flags in self.flags.items()}

    def _inside(self, kind: str, block: np.ndarray, place: np.ndarray) -> np.ndarray:
        return (self.flags[kind][block] & (np.arange(BLOCK) < place[:, None])).sum(1)

    def before(self, kind: str, places: np.ndarray) -> np.ndarray:
        """How many units or characters start before each byte place."""
        block, place = places // BLOCK, places % BLOCK
        total = self._inside(kind, block, place)
        while block.any():
            total += self.trees[kind][block]
            block = block & (block - 1)
        return total

    def chars_before_unit(self, unit: np.ndarray) -> np.ndarray:
        """How many characters lie before each unit, given by its number from 0."""
        tree, last = self.trees["units"], len(self.trees["units"]) - 1
        block, chars, left = np.zeros_like(unit), np.zeros_like(unit), unit.copy()
        for step in 1 << np.arange(last.bit_length())[::-1]:
            node = np.minimum(block + step, last)
            fits = (block + step < last) & (tree[node] <= left)
            left -= np.where(fits, tree[node], 0)
            chars += np.where(fits, self.trees["chars"][node], 0)
            block = np.where(fits, node, block)
        seen = self.flags["units"][block].cumsum(1, dtype=np.int16)
        # A number beyond the last unit means the end of all texts.
        place = np.where(seen[:, -1] > left, (seen > left[:, None]).argmax(1), BLOCK)
        return chars + self._inside("chars", block, place)


def cut_places(texts: pa.Array, first: np.ndarray, second: np.ndarray) -> pa.Array:
    """``n`` (units), ``prefix_chars`` and ``middle_chars`` of each text, cut at two random numbers modulo n + 1."""
    out = np.zeros((3, len(texts)), np.int64)
    for row, data, bounds in slices(texts):
        blocks = TextBlocks(data, bounds)
        rows = slice(row, row + len(bounds) - 1)
        units, chars = blocks.before("units", bounds), blocks.before("chars", bounds)
        n = np.diff(units)
        cuts = np.sort([first[rows] % (n + 1), second[rows] % (n + 1)], axis=0)
        low, high = (np.where(cut < n, blocks.chars_before_unit(units[:-1] + cut), chars[1:]) for cut in cuts)
        out[:, rows] = n, low - chars[:-1], high - low
    return pa.StructArray.from_arrays([pa.array(x) for x in out], ["n", "prefix_chars", "middle_chars"])


def random_numbers(id_: Column, seed: int) -> list[Column]:
    """Four repeatable random numbers of 32 bits for an id; no id counts as an empty one."""
    digest = F.sha2(F.concat(F.lit("%d:" % seed), F.coalesce(id_.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long") for k in range(4)]


def fill_in_middle(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 1,
                   percent: int = 90, suffix_first_percent: int = 20) -> DataFrame:
    """``docs`` with ``n`` (units), ``form``, ``prefix_chars``, ``middle_chars`` and ``output``.

    ``percent`` of the texts are rearranged, and ``suffix_first_percent`` of those start
    with the suffix (form ``spm``, else ``psm``). The others stay as they are (``plain``,
    lengths null), as do empty texts and texts that hold a mark themselves. Null texts are
    empty. Texts of any length are cut as a whole. Rows that repeat an id and a text get
    the same cuts. Input columns named like the new ones are replaced.
    """
    h1, h2, h3, h4 = random_numbers(F.col(id_col), seed)
    text = F.coalesce(F.col(text_col), F.lit(""))

    @F.arrow_udf(CUTS)
    def cuts(texts: pa.Array, first: pa.Array, second: pa.Array) -> pa.Array:
        return cut_places(texts, first.to_numpy(), second.to_numpy())

    plain = (text == "") | text.rlike(ANY_MARK) | (h3 % 100 >= percent)
    form = F.when(plain, "plain").when(h4 % 100 < suffix_first_percent, "spm").otherwise("psm")
    cut = docs.withColumns({"__text": text, "__form": form, "__cuts": cuts(text, h1, h2)})
    text, start, length = F.col("__text"), F.col("__cuts.prefix_chars").cast("int"), F.col("__cuts.middle_chars").cast("int")
    prefix, middle = F.substring(text, F.lit(1), start), F.substring(text, start + 1, length)
    suffix = F.substring(text, start + length + 1, F.lit(2 ** 31 - 1))
    moved = F.col("__form") != "plain"
    output = (F.when(~moved, text)
              .when(F.col("__form") == "psm", F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle))
              .otherwise(F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle)))
    return cut.withColumns({
        "n": F.col("__cuts.n"), "form": F.col("__form"), "prefix_chars": F.when(moved, F.col("__cuts.prefix_chars")),
        "middle_chars": F.when(moved, F.col("__cuts.middle_chars")), "output": output}).drop("__text", "__form", "__cuts")


def restored(output: Column, form: Column) -> Column:
    """The text that :func:`fill_in_middle` made ``output`` of."""
    parts = F.split(output, ANY_MARK, -1)
    order = {"psm": (1, 3, 2), "spm": (2, 3, 1)}
    text = F.when(form == "plain", output)
    for name, places in order.items():
        text = text.when(form == name, F.concat(*[F.get(parts, F.lit(p)) for p in places]))
    return text
