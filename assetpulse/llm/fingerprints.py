"""Document fingerprints that subtract: invertible Bloom lookup sketches.

A text is cut into paragraphs, and each paragraph's digest is folded by XOR
into three cells of a small table. Subtracting the tables of two versions
cancels every paragraph they share. What is left can be peeled: a cell that
holds a single digest gives it away, and removing it from its other cells lays
open the next. If peeling gets stuck, the tables were too small for the
difference, and larger ones are tried. A sample of the digests tells which
tables are too small from the start.

A digest carries a 24-bit check of its own other bits, which tells a cell with
one digest from a cell with several.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assetpulse.llm.common import let

#: A paragraph ends with its line or sentence; longer ones are cut every 40 characters.
PARAGRAPH = r"[^\n.!?]{1,40}"
CHECK = 0xFFFFFF
#: Cells in each of a table's three parts, tried in this order; powers of 2 or 3.
SIZES = (8, 27, 81, 243)
#: Cells of a run, by the size of the table.
RUNS = {8: 8, 27: 9, 81: 9, 243: 27}
ROUNDS = 16
#: Bits of a digest that are all 0 in the sample, a quarter, from which the size of a difference is estimated.
SAMPLE = 3 << 24
#: Digests a cell that a table rarely gives back.
FULL = 0.9


def checked(value: Column) -> Column:
    """A digest whose low 24 bits follow from its high 40."""
    return let(value.bitwiseAND(F.lit(~CHECK)),
               lambda high: high.bitwiseOR(F.xxhash64(high).bitwiseAND(F.lit(CHECK))))


def paragraph_digests(text: Column) -> Column:
    """The distinct digests of all of a text's paragraphs in order; null counts as empty."""
    parts = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(PARAGRAPH), F.lit(0))
    return F.transform(F.sort_array(F.array_distinct(F.transform(parts, lambda p: F.xxhash64(p)))), checked)


def dealt(groups: Column, digit: str, ways: int) -> Column:
    """Each group of placed digests cut into several by one digit of their place."""
    return F.flatten(F.transform(groups, lambda group: F.array(*(
        F.filter(group, lambda d: d[digit] == value) for value in range(ways)))))


def folded(cells: Column, digests: Column, size: int) -> Column:
    """XOR every digest into a cell of each of the three parts; doing so twice removes it.

    Digests are first dealt to runs of cells, so each is held against the cells
    of three runs, not against all.
    """
    width = RUNS[size]

    def one_part(part: int) -> Column:
        at = lambda d: F.pmod(F.xxhash64(d, F.lit(size + part)), F.lit(size)).cast("int")
        placed = F.transform(digests, lambda d: F.struct(
            d.alias("digest"), F.floor(at(d) / width).cast("int").alias("run"), (at(d) % width).alias("at")))
        return let(placed, lambda all_of_part: F.flatten(F.transform(
            F.sequence(F.lit(0), F.lit(size // width - 1)), lambda run: let(
                F.filter(all_of_part, lambda d: d["run"] == run),
                lambda near: F.transform(
                    F.slice(cells, run * width + (part * size + 1), F.lit(width)), lambda cell, i: F.aggregate(
                        near, cell, lambda acc, d: F.when(d["at"] == i, acc.bitwiseXOR(d["digest"])).otherwise(acc)))))))

    return F.concat(*(one_part(part) for part in range(3)))


def sketch(digests: Column, size: int) -> Column:
    """The table of all digests, with three times ``size`` cells.

    Digests are dealt to cells digit by digit of the cell's number, so each is
    looked at a few times and not held against every cell of a run.
    """
    ways = 3 if size % 3 == 0 else 2
    widths = [w for w in (ways ** k for k in range(6)) if w < size][::-1]

    def one_part(part: int) -> Column:
        groups = F.array(F.transform(digests, lambda d: let(
            F.pmod(F.xxhash64(d, F.lit(size + part)), F.lit(size)).cast("int"), lambda at: F.struct(
                d.alias("digest"), *((F.floor(at / w) % ways).cast("int").alias(f"by_{w}") for w in widths)))))
        for w in widths:
            groups = dealt(groups, f"by_{w}", ways)
        return F.transform(groups, lambda near: F.aggregate(
            near, F.lit(0).cast("long"), lambda acc, d: acc.bitwiseXOR(d["digest"])))

    return F.concat(*(one_part(part) for part in range(3)))


def subtracted(left: Column, right: Column) -> Column:
    return F.zip_with(left, right, lambda x, y: x.bitwiseXOR(y))


def peeled(difference: Column, size: int) -> Column:
    """The digests left in a subtracted table, or null if peeling gets stuck."""
    def alone(cell: Column, i: Column) -> Column:
        part = F.floor(i / size)
        check = cell.bitwiseXOR(F.xxhash64(cell.bitwiseAND(F.lit(~CHECK)))).bitwiseAND(F.lit(CHECK))
        return ((cell != 0) & (check == 0)
                & (F.pmod(F.xxhash64(cell, (part + size).cast("int")), F.lit(size)) + part * size == i))

    def next_round(state: Column, _: Column) -> Column:
        found = F.array_distinct(F.filter(state["cells"], alone))
        return F.when(state["going"], let(found, lambda new: F.struct(
            F.when(F.size(new) > 0, folded(state["cells"], new, size)).otherwise(state["cells"]).alias("cells"),
            F.concat(state["found"], new).alias("found"),
            (F.size(new) > 0).alias("going")))).otherwise(state)

    start = F.struct(difference.alias("cells"), F.array().cast("array<bigint>").alias("found"), F.lit(True).alias("going"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, next_round, lambda end: F.when(
        ~F.exists(end["cells"], lambda c: c != 0), end["found"]))


def exclusive(left: Column, right: Column) -> Column:
    """What one of two arrays has and the other has not."""
    return F.array_union(F.array_except(left, right), F.array_except(right, left))


def differing_digests(left: Column, right: Column, sizes: tuple[int, ...] = SIZES) -> Column:
    """Digests that one of two digest arrays has and the other has not.

    Tables are tried until one peels, from the smallest that the difference is
    likely to fit to the largest. Differences too large for the largest are
    taken from the arrays themselves.
    """
    sampled = lambda digests: F.filter(digests, lambda d: d.bitwiseAND(F.lit(SAMPLE)) == 0)
    # Folding both into one table is the same as subtracting two.
    tries = {n: peeled(sketch(F.concat(left, right), n), n) for n in sizes}
    return let(4 * F.size(exclusive(sampled(left), sampled(right))), lambda likely: F.coalesce(
        *(F.when(likely <= int(FULL * 3 * n), tries[n]) for n in sizes[:-1]), tries[sizes[-1]], exclusive(left, right)))


def likeness(left: Column, right: Column, differing: Column) -> Column:
    """Shared digests as a share of all, from 0 to 1; two empty texts are alike."""
    both = F.size(left) + F.size(right)
    return F.when(both == 0, 1.0).otherwise(let(F.size(differing), lambda n: (both - n) / (both + n)))


def changed_paragraphs(versions: DataFrame, old: str, new: str) -> DataFrame:
    """Add ``removed`` and ``added``: paragraphs that only one of two text columns has.

    Every paragraph counts, in the order of the text. Null texts are empty.
    """
    parts = lambda c: F.regexp_extract_all(F.coalesce(F.col(c), F.lit("")), F.lit(PARAGRAPH), F.lit(0))
    only = lambda c: let(F.col("_changed"), lambda changed: F.array_distinct(F.filter(
        parts(c), lambda p: F.array_contains(changed, checked(F.xxhash64(p))))))
    differing = let(paragraph_digests(F.col(old)), lambda a: let(
        paragraph_digests(F.col(new)), lambda b: differing_digests(a, b)))
    return (versions.withColumn("_changed", F.explode(F.array(differing)))
            .withColumn("removed", only(old)).withColumn("added", only(new)).drop("_changed"))


def fingerprint(table: Column) -> Column:
    """A table in hexadecimal."""
    return F.lower(F.array_join(F.transform(table, lambda c: F.lpad(F.hex(c), 16, "0")), ""))


def compare_versions(versions: DataFrame) -> DataFrame:
    """Fingerprint texts and edited texts, and say how alike they are.

    ``versions`` needs doc_id, text, edited_text and next_text (another text to
    compare with). Returns doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited and near_next. A fingerprint is the smallest
    table of all digests of a text. Where the difference of two fingerprints does
    not peel, larger tables are tried. Null texts count as empty; two empty texts
    have the likeness 1, an empty and another text 0.
    """
    text, edited = (F.coalesce(c, F.lit("")) for c in ("text", "edited_text"))
    names, size = ("text", "edited_text", "next_text"), SIZES[0]
    # explode() keeps Spark from working the digests and tables out anew wherever they are used.
    once = lambda made: F.explode(F.array(F.struct(*(made(c).alias(c) for c in names))))
    tables = versions.select(
        "doc_id", F.char_length(text).cast("long").alias("n_chars"),
        F.sha2(edited.cast("binary"), 256).alias("edited_sha256"),
        once(lambda c: paragraph_digests(F.col(c))).alias("d")).select(
        "*", once(lambda c: sketch(F.col(f"d.{c}"), size)).alias("t"))
    near = lambda other: likeness(F.col("d.text"), F.col(f"d.{other}"), F.coalesce(
        peeled(subtracted(F.col("t.text"), F.col(f"t.{other}")), size),
        differing_digests(F.col("d.text"), F.col(f"d.{other}"), SIZES[1:])))
    return tables.select(
        "doc_id", "n_chars", "edited_sha256", fingerprint(F.col("t.text")).alias("fingerprint"),
        fingerprint(F.col("t.edited_text")).alias("edited_fingerprint"),
        near("edited_text").alias("near_edited"), near("next_text").alias("near_next"))
