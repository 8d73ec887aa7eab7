"""Document fingerprints as invertible Bloom lookup tables, in built-in functions only.

A fingerprint is a row of cells. Each distinct paragraph's digest is added to one cell in each of
three parts, and a cell keeps a count, the XOR of its digests and the XOR of their checksums. When
two fingerprints are subtracted, shared paragraphs cancel. A cell that is left with a single digest
gives it away, and taking that one out of its other cells frees more (Eppstein et al., 2011).

If the peeling gets stuck, both sides are sketched again four times as large, with other hashes. The
larger sketch is four sketches of the usual size over a quarter of the digests each, so a long
document becomes many small rows and only the quarters that fail are tried once more.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_remove,
    array_repeat,
    bit_get,
    btrim,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    flatten,
    forall,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from leafcast.llm.frames import (
    columns_except,
    checkpoint_and_cleanup,
    temp_column_name,
    sanitize_text,
)

NUM_SUBTABLES = 3
SUBTABLE_BITS = 4
NUM_CELLS = NUM_SUBTABLES << SUBTABLE_BITS
GROWTH_FACTOR = 4


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` evaluated once, however often it is used."""
    return transform(array(value), use)[0]


def _make_cell(entries: Column, digests: Column, checks: Column) -> Column:
    return struct(
        entries.alias("entries"), digests.alias("digests"), checks.alias("checks")
    )


def _empty_cell() -> Column:
    return _make_cell(lit(0), lit(0).cast("long"), lit(0))


def _combine_cells(cell: Column, other: Column, sign: int) -> Column:
    return _make_cell(
        (
            cell["entries"] + other["entries"]
            if sign > 0
            else cell["entries"] - other["entries"]
        ),
        cell["digests"].bitwiseXOR(other["digests"]),
        cell["checks"].bitwiseXOR(other["checks"]),
    )


def _cell_mask(digest: Column, attempt: int) -> Column:
    """A bit for each of the digest's cells."""

    def bits(draw: Column) -> Column:
        fields = [
            shiftright(draw, SUBTABLE_BITS * part) for part in range(NUM_SUBTABLES)
        ]
        cells = [
            field.bitwiseAND(2**SUBTABLE_BITS - 1) + (part << SUBTABLE_BITS)
            for part, field in enumerate(fields)
        ]
        return sum(
            call_function("shiftleft", lit(1).cast("long"), cell) for cell in cells
        )

    return _let(F.hash(digest, lit(attempt)), bits)


def _apply_entries(cells: Column, entries: Column, sign: int, attempt: int) -> Column:
    """``cells`` with each entry, a cell of one digest, added to or taken from its own cells."""

    def apply(so_far: Column, entry: Column) -> Column:
        def within(mask: Column) -> Column:
            def updated(cell: Column, place: Column) -> Column:
                is_hit = bit_get(mask, place) == 1
                return when(is_hit, _combine_cells(cell, entry, sign)).otherwise(cell)

            return transform(so_far, updated)

        return _let(_cell_mask(entry["digests"], attempt), within)

    return aggregate(entries, cells, apply)


def _build_sketch(digests: Column, attempt: int = 0) -> Column:
    entries = transform(
        digests, lambda digest: _make_cell(lit(1), digest, F.hash(digest))
    )
    return _apply_entries(array_repeat(_empty_cell(), NUM_CELLS), entries, 1, attempt)


def _peel_difference(old: Column, new: Column, attempt: int = 0) -> Column:
    """The entries in which two sketches differ, +1 for old and -1 for new; null if stuck."""

    def state(cells: Column, found: Column, moving: Column) -> Column:
        return struct(
            cells.alias("cells"), found.alias("found"), moving.alias("moving")
        )

    def is_pure(cell: Column) -> Column:
        return (F.abs(cell["entries"]) == 1) & (
            F.hash(cell["digests"]) == cell["checks"]
        )

    def peel(now: Column, _: Column) -> Column:
        def without(pure: Column) -> Column:
            cells = _apply_entries(now["cells"], pure, -1, attempt)
            return state(cells, concat(now["found"], pure), size(pure) > 0)

        pure = array_distinct(F.filter(now["cells"], is_pure))
        return when(now["moving"], _let(pure, without)).otherwise(now)

    def outcome(last: Column) -> Column:
        return when(
            forall(last["cells"], lambda cell: cell == _empty_cell()), last["found"]
        )

    difference = zip_with(old, new, lambda cell, other: _combine_cells(cell, other, -1))
    first = state(difference, array_repeat(_empty_cell(), 0), lit(True))
    return aggregate(sequence(lit(1), lit(NUM_CELLS)), first, peel, outcome)


def _summarize_difference(found: Column, n_old: Column) -> Column:
    """The ``removed`` and ``added`` digests, and ``likeness``, the Jaccard index of both sides."""

    def side(sign: int) -> Column:
        return sort_array(
            F.filter(found, lambda entry: entry["entries"] == sign)["digests"]
        )

    removed, added = side(1), side(-1)
    likeness = coalesce(
        try_divide(n_old - size(removed), n_old + size(added)), lit(1.0)
    )
    return struct(
        removed.alias("removed"), added.alias("added"), likeness.alias("likeness")
    )


def paragraph_digests(text: Column) -> Column:
    """The 64-bit digests of a text's distinct paragraphs: its trimmed lines, unless blank."""
    lines = transform(split(text, "\n"), lambda line: btrim(line, lit(" \t\r")))
    return array_distinct(
        transform(array_remove(lines, ""), lambda line: xxhash64(line))
    )


def _serialize_sketch(sketch: Column) -> Column:
    def numbers(cell: Column) -> Column:
        text = concat_ws(":", cell["entries"], cell["digests"], cell["checks"])
        return when(cell["entries"] > 0, text).otherwise("")

    return array_join(transform(sketch, numbers), ",")


def _parse_fingerprint(fingerprint: Column) -> Column:
    def cell(text: Column) -> Column:
        def of(parts: Column) -> Column:
            return _make_cell(
                parts[0].cast("int"), parts[1].cast("long"), parts[2].cast("int")
            )

        return when(text == "", _empty_cell()).otherwise(_let(split(text, ":"), of))

    return transform(split(fingerprint, ","), cell)


def fingerprint(column: str = "text") -> Column:
    """A text's sketch as a string. Equal texts have equal ones, and null is the empty text."""
    return _serialize_sketch(_build_sketch(paragraph_digests(sanitize_text(column))))


def compare_fingerprints(old: Column, new: Column) -> Column:
    """``removed``, ``added`` and ``likeness`` from two stored fingerprints, without the texts.

    It is null if either is null or the peeling gets stuck, as it does beyond some 30 differences.
    """

    def compare(sketch: Column) -> Column:
        in_one_part = F.slice(sketch, 1, 2**SUBTABLE_BITS)["entries"]
        n_old = aggregate(in_one_part, lit(0), lambda total, entries: total + entries)
        found = _peel_difference(sketch, _parse_fingerprint(new))
        return _let(
            found, lambda own: when(own.isNotNull(), _summarize_difference(own, n_old))
        )

    return _let(_parse_fingerprint(old), compare)


def _split_undecoded_pairs(stuck: DataFrame, attempt: int) -> DataFrame:
    def share(side: str) -> Column:
        def belongs(digest: Column) -> Column:
            return pmod(xxhash64(digest, lit(attempt)), lit(GROWTH_FACTOR)) == col(
                "share"
            )

        return F.filter(side, belongs).alias(side)

    shares = stuck.withColumn("share", explode(lit(list(range(GROWTH_FACTOR)))))
    return shares.select("row", "version", share("old"), share("new"))


def _reconcile_pairs(pairs: DataFrame) -> DataFrame:
    """The entries ``found`` for each ``row`` and ``version``, spread over one or more rows."""
    solved = []
    for attempt in count():
        sketches = (_build_sketch(col(side), attempt) for side in ("old", "new"))
        tried = checkpoint_and_cleanup(
            pairs.withColumn("found", _peel_difference(*sketches, attempt))
        )
        solved.append(
            tried.filter(col("found").isNotNull()).select("row", "version", "found")
        )
        stuck = tried.filter(col("found").isNull())
        if stuck.isEmpty():
            return reduce(DataFrame.union, solved)
        pairs = _split_undecoded_pairs(stuck.drop("found").hint("rebalance"), attempt)


def compare_versions(
    rows: DataFrame, versions: Sequence[str], base: str = "text"
) -> DataFrame:
    """Compare the text in ``base`` with those in the columns ``versions``, through their sketches.

    ``base`` gives way to its ``fingerprint``. Each version's column becomes a struct of its own
    ``fingerprint``, the digests ``removed`` from the base and ``added`` to it, and ``likeness``,
    their paragraphs' Jaccard index. A null text is empty, and two empty texts have likeness 1.
    A difference of any size is recovered, and every row is compared on its own.
    """
    row = temp_column_name()
    digests = temp_column_name()
    all_digests = array(
        *[paragraph_digests(sanitize_text(name)) for name in (base, *versions)]
    )
    carried = columns_except(rows, [base, *versions, "fingerprint"])
    row_id = monotonically_increasing_id().alias(row)
    digested = checkpoint_and_cleanup(
        rows.select(*carried, row_id, all_digests.alias(digests))
    )
    old = col(digests)[0]
    others = F.slice(digests, 2, len(versions))
    pairs = digested.select(
        col(row).alias("row"),
        old.alias("old"),
        posexplode(others).alias("version", "new"),
    )
    found = [
        flatten(collect_list(when(col("version") == place, col("found"))))
        for place in range(len(versions))
    ]
    differences = (
        _reconcile_pairs(pairs).groupBy("row").agg(*found).toDF(row, *versions)
    )
    changes = [
        _summarize_difference(col(name), size(old))
        .withField("fingerprint", _serialize_sketch(_build_sketch(others[place])))
        .alias(name)
        for place, name in enumerate(versions)
    ]
    own = _serialize_sketch(_build_sketch(old)).alias("fingerprint")
    return digested.join(differences, row).select(*carried, own, *changes)
